-- Per endpoint: distinct calls, 200s, 429s, latest fetch time and latest status.
WITH r AS (SELECT DISTINCT response_id, endpoint, http_status, fetched_at FROM api_responses)
SELECT endpoint, count(*) AS total_calls, count(*) FILTER (WHERE http_status = 200) AS status_200,
       count(*) FILTER (WHERE http_status = 429) AS rate_limits_hit,
       arg_max(http_status, (fetched_at, response_id)) AS last_status, max(fetched_at) AS last_call_at
FROM r GROUP BY endpoint
