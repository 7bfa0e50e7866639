-- Rows that each table loses when the requested users and watchlists are deleted with all they own.
WITH gone AS (SELECT user_id FROM users WHERE user_id IN (SELECT entity_key FROM delete_requests WHERE entity = 'user')),
lists AS (
    SELECT watchlist_id FROM watchlists WHERE user_id IN (FROM gone)
       OR watchlist_id IN (SELECT entity_key FROM delete_requests WHERE entity = 'watchlist')
), current AS (
    SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)
), losses AS (
    SELECT 'users' AS table_name, count(*) AS rows_before, count(*) FILTER (user_id IN (FROM gone)) AS rows_removed FROM users
    UNION ALL SELECT 'watchlists', count(*), count(*) FILTER (watchlist_id IN (FROM lists)) FROM watchlists
    UNION ALL SELECT 'watchlist_tickers', count(*), count(*) FILTER (watchlist_id IN (FROM lists)) FROM current
    UNION ALL SELECT 'research_notes', count(*), count(*) FILTER (user_id IN (FROM gone)) FROM research_notes
    UNION ALL SELECT 'analysis_reports', count(*), count(*) FILTER (user_id IN (FROM gone)) FROM analysis_reports
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM losses
