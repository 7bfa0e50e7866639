-- Companies plus a '{ticker} Corp' stub for every added ticker not yet present (first add's time).
WITH a AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t, change_seq, submitted_at
  FROM watchlist_changes WHERE action = 'add'
), f AS (
  SELECT t, arg_min(submitted_at, change_seq) AS first_at FROM a WHERE regexp_matches(t, '^\pL+$') GROUP BY t
)
SELECT ticker, name, sector, industry, description, market_cap, pe_ratio, dividend_yield, updated_at FROM companies
UNION ALL
SELECT t, t || ' Corp', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), first_at
FROM f WHERE t NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL)
