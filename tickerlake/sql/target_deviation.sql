-- Distance of each watched ticker's current close from its targets, in percent.
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                     FROM price_snapshots) WHERE rn = 1),
j AS (SELECT cur.watchlist_id, cur.ticker, q.close_price AS p, coalesce(cur.target_buy_price, 0.0) AS b,
             coalesce(cur.target_sell_price, 0.0) AS s FROM cur JOIN q ON q.ticker = cur.ticker)
SELECT watchlist_id, ticker, p AS current_price, b AS target_buy, s AS target_sell,
       CASE WHEN b = 0 THEN 0.0 ELSE round((p - b) / b * 100, 2) END AS pct_vs_buy,
       CASE WHEN s = 0 THEN 0.0 ELSE (p - s) / s * 100 END AS pct_vs_sell
FROM j
