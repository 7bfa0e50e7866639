-- Groups of identical stored quotes (nulls equal) with the kept and dropped ids.
SELECT ticker, snapshot_time, open_price, high_price, low_price, close_price, volume,
       count(*) AS copies, min(snapshot_id) AS kept_id,
       list_sort(list(snapshot_id))[2:] AS dropped_ids
FROM price_snapshots
GROUP BY ticker, snapshot_time, open_price, high_price, low_price, close_price, volume
HAVING count(*) >= 2
