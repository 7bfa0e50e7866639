-- Screener ratings and mean day change per sector.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                 FROM price_snapshots) WHERE rn = 1
), j AS (
  SELECT CASE WHEN c.ticker IS NOT NULL THEN coalesce(c.pe_ratio, 0.0) ELSE 25.0 END AS pe,
         CASE WHEN c.ticker IS NOT NULL THEN c.sector ELSE 'Tech' END AS sector,
         coalesce(q.close_price, 0.0) AS cl, coalesce(q.open_price, 0.0) AS op
  FROM q LEFT JOIN companies c ON c.ticker = q.ticker
), r AS (
  SELECT *, CASE WHEN op = 0 THEN 0.0 ELSE (cl - op) / op * 100 END AS chg FROM j
), s AS (
  SELECT sector, chg AS change_pct,
         CASE WHEN chg > 0 AND pe < 45 THEN 'BUY' WHEN chg >= -1 THEN 'HOLD' ELSE 'SELL' END AS rating FROM r
)
SELECT sector, count(*) AS tickers, count(*) FILTER (WHERE rating = 'BUY') AS buy,
       count(*) FILTER (WHERE rating = 'HOLD') AS hold, count(*) FILTER (WHERE rating = 'SELL') AS sell,
       avg(change_pct) AS avg_change_pct
FROM s GROUP BY sector
