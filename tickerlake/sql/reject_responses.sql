-- Every landed response the bronze job cannot use, with the first failing test.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint, ticker, http_status, fetched_at, body,
         regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS sym
  FROM api_responses
), t AS (
  SELECT *, CASE
      WHEN http_status <> 200 THEN 'http_status'
      WHEN body IS NULL THEN 'null_body'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed_json'
      WHEN sym = '' THEN 'empty_symbol'
      WHEN endpoint = 'news' AND coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'no_results'
    END AS reason
  FROM r
)
SELECT response_id, endpoint, ticker, http_status, fetched_at, reason FROM t WHERE reason IS NOT NULL
