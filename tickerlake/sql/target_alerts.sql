-- Watched tickers whose current close reached a positive buy or sell target.
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                     FROM price_snapshots) WHERE rn = 1)
SELECT cur.watchlist_id, cur.ticker, q.close_price, q.snapshot_time, cur.target_buy_price, cur.target_sell_price,
       CASE WHEN cur.target_buy_price > 0 AND q.close_price <= cur.target_buy_price THEN 'BELOW_BUY'
            WHEN cur.target_sell_price > 0 AND q.close_price >= cur.target_sell_price THEN 'ABOVE_SELL'
            END AS alert
FROM cur JOIN q ON q.ticker = cur.ticker
WHERE (cur.target_buy_price > 0 AND q.close_price <= cur.target_buy_price)
   OR (cur.target_sell_price > 0 AND q.close_price >= cur.target_sell_price)
