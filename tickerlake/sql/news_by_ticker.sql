-- The 15 newest articles of every ticker.
SELECT ticker, rank, article_id, title, publisher, sentiment, published_utc FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY published_utc DESC NULLS FIRST, article_id) AS INTEGER) AS rank
  FROM news_articles
) WHERE rank <= 15
