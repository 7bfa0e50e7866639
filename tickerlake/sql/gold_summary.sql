-- One summary row per ticker over its whole stored history.
SELECT ticker,
       avg(close_price) AS avg_close,
       max(high_price) AS max_high,
       min(low_price) AS min_low,
       sum(volume) AS total_volume,
       avg(CASE WHEN open_price IS NULL OR open_price = 0 THEN NULL
                ELSE (close_price - open_price) / open_price * 100 END) AS avg_daily_return_pct,
       count(*) AS snapshot_count
FROM price_snapshots GROUP BY ticker
