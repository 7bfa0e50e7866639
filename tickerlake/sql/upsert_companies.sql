-- Company updates merged: the last accepted update per cleaned ticker replaces all attributes.
WITH u AS (
  SELECT * FROM (SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS k FROM company_updates)
  WHERE k <> '' AND name IS NOT NULL
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY update_seq DESC) AS rn FROM u) WHERE rn = 1
)
SELECT coalesce(c.ticker, w.k) AS ticker,
       CASE WHEN w.k IS NULL THEN c.name ELSE w.name END AS name,
       CASE WHEN w.k IS NULL THEN c.sector ELSE w.sector END AS sector,
       CASE WHEN w.k IS NULL THEN c.industry ELSE w.industry END AS industry,
       CASE WHEN w.k IS NULL THEN c.description ELSE w.description END AS description,
       CASE WHEN w.k IS NULL THEN c.market_cap ELSE w.market_cap END AS market_cap,
       CASE WHEN w.k IS NULL THEN c.pe_ratio ELSE w.pe_ratio END AS pe_ratio,
       CASE WHEN w.k IS NULL THEN c.dividend_yield ELSE w.dividend_yield END AS dividend_yield,
       CASE WHEN w.k IS NULL THEN c.updated_at ELSE w.received_at END AS updated_at
FROM companies c FULL OUTER JOIN w ON w.k = c.ticker
