-- Equal-weight compounded value of each current watchlist from daily closes.
WITH cur AS (SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
d AS (SELECT ticker, CAST(timezone('UTC', snapshot_time) AS DATE) AS day, arg_max(close_price, (snapshot_time, snapshot_id)) AS close
      FROM price_snapshots GROUP BY ticker, CAST(timezone('UTC', snapshot_time) AS DATE)),
r AS (SELECT ticker, day, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY day), 0) - 1 AS r FROM d),
w AS (SELECT cur.watchlist_id, r.day, avg(r.r) AS daily_return
      FROM cur JOIN r ON r.ticker = cur.ticker WHERE r.r IS NOT NULL GROUP BY cur.watchlist_id, r.day)
SELECT watchlist_id, day, daily_return,
       10000 * product(1 + daily_return) OVER (PARTITION BY watchlist_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM w
