-- Five-row moving average of the close per ticker.
SELECT snapshot_id, ticker, snapshot_time, close_price,
       avg(close_price) OVER (PARTITION BY ticker ORDER BY snapshot_time, snapshot_id
                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5
FROM price_snapshots
