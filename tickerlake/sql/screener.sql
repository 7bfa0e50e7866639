-- BUY / HOLD / SELL from the current day change and P/E, with defaults for missing companies.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                 FROM price_snapshots) WHERE rn = 1
), j AS (
  SELECT q.ticker, c.ticker IS NOT NULL AS has,
         CASE WHEN c.ticker IS NOT NULL THEN coalesce(c.pe_ratio, 0.0) ELSE 25.0 END AS pe,
         CASE WHEN c.ticker IS NOT NULL THEN coalesce(c.market_cap, 0.0) ELSE 1e11 END AS cap,
         CASE WHEN c.ticker IS NOT NULL THEN c.sector ELSE 'Tech' END AS sector,
         coalesce(q.close_price, 0.0) AS cl, coalesce(q.open_price, 0.0) AS op
  FROM q LEFT JOIN companies c ON c.ticker = q.ticker
), r AS (
  SELECT *, CASE WHEN op = 0 THEN 0.0 ELSE (cl - op) / op * 100 END AS chg FROM j
)
SELECT ticker, sector, cl AS close_price, round(chg, 2) AS change_pct, pe AS pe_ratio,
       round(cap / 1e9, 1) AS market_cap_b,
       CASE WHEN chg > 0 AND pe < 45 THEN 'BUY' WHEN chg >= -1 THEN 'HOLD' ELSE 'SELL' END AS rating
FROM r
