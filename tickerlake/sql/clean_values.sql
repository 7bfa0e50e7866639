-- Display values of articles with em dash placeholders.
SELECT article_id,
       coalesce(strftime(timezone('UTC', published_utc), '%Y-%m-%d'), '—') AS published_date,
       coalesce(strftime(timezone('UTC', synced_at), '%b %d, %H:%M'), '—') AS synced_text,
       coalesce(author, '—') AS author_text,
       coalesce(sentiment, '—') AS sentiment_text
FROM news_articles
