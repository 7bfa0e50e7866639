-- 14-row simple-mean RSI of the close per ticker.
WITH d AS (
  SELECT *, coalesce(close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id), 0.0) AS d
  FROM price_snapshots
), g AS (
  SELECT snapshot_id, ticker, snapshot_time, close_price,
         avg(greatest(d, 0.0)) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id
                                     ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gain,
         avg(greatest(-d, 0.0)) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id
                                      ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS loss
  FROM d
)
SELECT snapshot_id, ticker, snapshot_time, close_price, 100 - 100 / (1 + gain / (loss + 0.000001)) AS rsi14 FROM g
