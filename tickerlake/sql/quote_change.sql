-- Day change of the current quote, nulls read as zero.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                 FROM price_snapshots) WHERE rn = 1
), z AS (
  SELECT ticker, coalesce(close_price, 0.0) AS c, coalesce(open_price, 0.0) AS o, coalesce(volume, 0) AS v FROM q
)
SELECT ticker, c AS close_price, o AS open_price, c - o AS change,
       CASE WHEN o = 0 THEN 0.0 ELSE (c - o) / o * 100 END AS change_pct,
       c >= o AS is_up, v / 1000000.0 AS volume_m
FROM z
