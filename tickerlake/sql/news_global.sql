-- The 25 newest articles overall.
SELECT CAST(row_number() OVER (ORDER BY published_utc DESC NULLS FIRST, article_id) AS INTEGER) AS rank,
       article_id, ticker, title, publisher, published_utc
FROM news_articles
ORDER BY published_utc DESC NULLS FIRST, article_id
LIMIT 25
