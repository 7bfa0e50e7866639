-- Dashboard edits applied to present keys only.
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
e AS (SELECT * FROM (SELECT watchlist_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
                            coalesce(target_buy_price, 0.0) AS b, coalesce(target_sell_price, 0.0) AS s, coalesce(notes, '') AS n,
                            row_number() OVER (PARTITION BY watchlist_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) ORDER BY change_seq DESC) AS rn
                     FROM watchlist_changes WHERE action = 'edit') WHERE rn = 1)
SELECT cur.watchlist_id, cur.ticker,
       CASE WHEN e.ticker IS NULL THEN cur.target_buy_price ELSE e.b END AS target_buy_price,
       CASE WHEN e.ticker IS NULL THEN cur.target_sell_price ELSE e.s END AS target_sell_price,
       CASE WHEN e.ticker IS NULL THEN cur.notes ELSE e.n END AS notes,
       cur.added_at
FROM cur LEFT JOIN e ON e.watchlist_id = cur.watchlist_id AND e.ticker = cur.ticker
