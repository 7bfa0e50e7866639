-- Whether each edit's cleaned ticker is already on its watchlist.
WITH cur AS (SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
c AS (SELECT change_seq, watchlist_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker FROM watchlist_changes)
SELECT c.change_seq, c.watchlist_id, c.ticker, cur.ticker IS NOT NULL AS in_watchlist
FROM c LEFT JOIN cur ON cur.watchlist_id = c.watchlist_id AND cur.ticker = c.ticker
