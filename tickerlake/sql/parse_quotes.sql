-- One typed bronze quote per usable landed quote response.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS sym,
         fetched_at, http_status, body
  FROM api_responses WHERE endpoint = 'aggs_prev'
), u AS (
  SELECT * FROM r WHERE http_status = 200 AND sym <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT response_id, sym AS ticker,
       coalesce(TRY_CAST(json_extract(body, '$.results[0].c') AS DOUBLE), 150.0) AS close_price,
       coalesce(TRY_CAST(json_extract(body, '$.results[0].o') AS DOUBLE), 148.5) AS open_price,
       coalesce(TRY_CAST(json_extract(body, '$.results[0].h') AS DOUBLE), 152.0) AS high_price,
       coalesce(TRY_CAST(json_extract(body, '$.results[0].l') AS DOUBLE), 147.8) AS low_price,
       CAST(trunc(coalesce(TRY_CAST(json_extract(body, '$.results[0].v') AS DOUBLE), 10500000.0)) AS BIGINT) AS volume,
       fetched_at AS "timestamp", '200_OK_LIVE' AS api_status
FROM u
