-- Row count of every stored table.
SELECT 'api_responses' AS table_name, count(*) AS row_count FROM api_responses
UNION ALL SELECT 'price_snapshots', count(*) FROM price_snapshots
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'company_updates', count(*) FROM company_updates
UNION ALL SELECT 'news_articles', count(*) FROM news_articles
UNION ALL SELECT 'news_embeddings', count(*) FROM news_embeddings
UNION ALL SELECT 'search_requests', count(*) FROM search_requests
UNION ALL SELECT 'watchlist_history', count(*) FROM watchlist_history
UNION ALL SELECT 'watchlist_changes', count(*) FROM watchlist_changes
UNION ALL SELECT 'agent_prompts', count(*) FROM agent_prompts
UNION ALL SELECT 'agent_tool_calls', count(*) FROM agent_tool_calls
UNION ALL SELECT 'research_notes', count(*) FROM research_notes
