-- Status of every remove: SUCCESS for the first remove of a present key.
WITH cur AS (SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
r AS (SELECT change_seq, watchlist_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM watchlist_changes WHERE action = 'remove'),
f AS (SELECT watchlist_id, ticker, min(change_seq) AS first_seq FROM r GROUP BY watchlist_id, ticker)
SELECT r.change_seq, r.watchlist_id, r.ticker,
       CASE WHEN cur.ticker IS NOT NULL AND r.change_seq = f.first_seq THEN 'SUCCESS' ELSE 'NOT_FOUND' END AS status
FROM r JOIN f ON f.watchlist_id = r.watchlist_id AND f.ticker = r.ticker
LEFT JOIN cur ON cur.watchlist_id = r.watchlist_id AND cur.ticker = r.ticker
