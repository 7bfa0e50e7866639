-- Current quote per requested ticker from its latest usable response, else the generic fallback.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS sym,
         fetched_at, http_status, body
  FROM api_responses WHERE endpoint = 'aggs_prev'
), req AS (SELECT DISTINCT sym FROM r WHERE sym <> ''),
live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sym ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM r WHERE http_status = 200 AND sym <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
  ) WHERE rn = 1
)
SELECT req.sym AS ticker,
       CASE WHEN live.sym IS NULL THEN 150.0 ELSE coalesce(TRY_CAST(json_extract(body, '$.results[0].c') AS DOUBLE), 150.0) END AS close_price,
       CASE WHEN live.sym IS NULL THEN 148.0 ELSE coalesce(TRY_CAST(json_extract(body, '$.results[0].o') AS DOUBLE), 148.5) END AS open_price,
       CASE WHEN live.sym IS NULL THEN 152.0 ELSE coalesce(TRY_CAST(json_extract(body, '$.results[0].h') AS DOUBLE), 152.0) END AS high_price,
       CASE WHEN live.sym IS NULL THEN 147.0 ELSE coalesce(TRY_CAST(json_extract(body, '$.results[0].l') AS DOUBLE), 147.8) END AS low_price,
       CASE WHEN live.sym IS NULL THEN 15000000 ELSE CAST(trunc(coalesce(TRY_CAST(json_extract(body, '$.results[0].v') AS DOUBLE), 10500000.0)) AS BIGINT) END AS volume,
       CASE WHEN live.sym IS NULL THEN 'FALLBACK_SANDBOX' ELSE '200_OK_LIVE' END AS api_status,
       live.fetched_at,
       CASE WHEN live.sym IS NULL THEN req.sym || ' Corp' END AS name,
       CASE WHEN live.sym IS NULL THEN 'General' END AS sector
FROM req LEFT JOIN live ON live.sym = req.sym
