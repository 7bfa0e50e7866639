-- Rows breaking declared primary-key, not-null and reference rules, one row per offending value.
WITH cur AS (SELECT * FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
pk AS (
  SELECT 'companies' AS table_name, 'ticker' AS column_name, ticker AS value, count(*) AS rows FROM companies GROUP BY ticker HAVING count(*) > 1
  UNION ALL SELECT 'news_articles', 'article_id', article_id, count(*) FROM news_articles GROUP BY article_id HAVING count(*) > 1
  UNION ALL SELECT 'news_embeddings', 'embedding_id', embedding_id, count(*) FROM news_embeddings GROUP BY embedding_id HAVING count(*) > 1
  UNION ALL SELECT 'research_notes', 'note_id', note_id, count(*) FROM research_notes GROUP BY note_id HAVING count(*) > 1
  UNION ALL SELECT 'agent_tool_calls', 'call_id', call_id, count(*) FROM agent_tool_calls GROUP BY call_id HAVING count(*) > 1
  UNION ALL SELECT 'price_snapshots', 'snapshot_id', CAST(snapshot_id AS VARCHAR), count(*) FROM price_snapshots GROUP BY snapshot_id HAVING count(*) > 1
  UNION ALL SELECT 'watchlist_history', 'version,watchlist_id,ticker',
         CAST(version AS VARCHAR) || ',' || coalesce(watchlist_id, '') || ',' || coalesce(ticker, ''), count(*)
         FROM watchlist_history GROUP BY version, watchlist_id, ticker HAVING count(*) > 1
), nn AS (
  SELECT 'price_snapshots' AS table_name, 'close_price' AS column_name, CAST(snapshot_id AS VARCHAR) AS value, count(*) AS rows FROM price_snapshots WHERE close_price IS NULL GROUP BY 3
  UNION ALL SELECT 'news_articles', 'title', article_id, count(*) FROM news_articles WHERE title IS NULL GROUP BY 3
  UNION ALL SELECT 'news_embeddings', 'chunk_text', embedding_id, count(*) FROM news_embeddings WHERE chunk_text IS NULL GROUP BY 3
  UNION ALL SELECT 'news_embeddings', 'embedding', embedding_id, count(*) FROM news_embeddings WHERE embedding IS NULL GROUP BY 3
  UNION ALL SELECT 'companies', 'name', ticker, count(*) FROM companies WHERE name IS NULL GROUP BY 3
), fk AS (
  SELECT 'price_snapshots' AS table_name, 'ticker' AS column_name, ticker AS value, count(*) AS rows FROM price_snapshots
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL) GROUP BY ticker
  UNION ALL SELECT 'news_articles', 'ticker', ticker, count(*) FROM news_articles
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL) GROUP BY ticker
  UNION ALL SELECT 'research_notes', 'ticker', ticker, count(*) FROM research_notes
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL) GROUP BY ticker
  UNION ALL SELECT 'watchlist_history', 'ticker', ticker, count(*) FROM (SELECT DISTINCT watchlist_id, ticker FROM cur) c
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL) GROUP BY ticker
  UNION ALL SELECT 'news_embeddings', 'article_id', article_id, count(*) FROM news_embeddings
    WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT article_id FROM news_articles WHERE article_id IS NOT NULL) GROUP BY article_id
)
SELECT table_name, 'primary_key' AS rule, column_name, value, rows FROM pk
UNION ALL SELECT table_name, 'not_null', column_name, value, rows FROM nn
UNION ALL SELECT table_name, 'foreign_key', column_name, value, rows FROM fk
