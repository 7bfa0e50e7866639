-- 20-row mean and sample deviation of the close, and the bands two deviations away.
WITH w AS (
  SELECT snapshot_id, ticker, snapshot_time, close_price,
         avg(close_price) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id
                                ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
         coalesce(stddev_samp(close_price) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id
                                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS std20
  FROM price_snapshots
)
SELECT snapshot_id, ticker, snapshot_time, close_price, ma20, std20, ma20 + 2 * std20 AS upper_band,
       ma20 - 2 * std20 AS lower_band
FROM w
