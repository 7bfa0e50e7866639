-- Rows each table loses when the companies named by delete requests go, with everything that depends on them.
WITH gone AS (SELECT DISTINCT c.ticker FROM companies c JOIN delete_requests d ON d.entity = 'company' AND d.entity_key = c.ticker),
cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
t AS (
  SELECT 'companies' AS table_name, ticker IN (FROM gone) AS removed FROM companies
  UNION ALL SELECT 'price_snapshots', ticker IN (FROM gone) FROM price_snapshots
  UNION ALL SELECT 'news_articles', ticker IN (FROM gone) FROM news_articles
  UNION ALL SELECT 'news_embeddings', coalesce(article_id IN (SELECT article_id FROM news_articles WHERE ticker IN (FROM gone)), false) FROM news_embeddings
  UNION ALL SELECT 'watchlist', ticker IN (FROM gone) FROM cur
  UNION ALL SELECT 'research_notes', ticker IN (FROM gone) FROM research_notes
  UNION ALL SELECT 'analysis_reports', ticker IN (FROM gone) FROM analysis_reports
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE removed) AS rows_removed,
       count(*) FILTER (WHERE removed IS NOT TRUE) AS rows_after
FROM t GROUP BY table_name
