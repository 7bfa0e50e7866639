-- Spread and open-to-close change of every stored quote.
SELECT snapshot_id, ticker, snapshot_time, high_price - low_price AS daily_spread,
       CASE WHEN open_price IS NULL OR open_price = 0 THEN NULL
            ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct
FROM price_snapshots
