-- Current quote with the company's name, sector and P/E.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                 FROM price_snapshots) WHERE rn = 1
)
SELECT q.ticker,
       CASE WHEN c.ticker IS NULL THEN q.ticker ELSE c.name END AS name,
       CASE WHEN c.ticker IS NULL THEN 'N/A' ELSE c.sector END AS sector,
       c.pe_ratio, c.ticker IS NOT NULL AS has_company,
       q.close_price, q.open_price, q.high_price, q.low_price, q.volume, q.snapshot_time
FROM q LEFT JOIN companies c ON c.ticker = q.ticker
