-- 300-character chunks at a 250-character stride of every article's document text.
WITH d AS (
  SELECT article_id, ticker,
         'Ticker: ' || coalesce(ticker, '') || ' | Publisher: ' || coalesce(publisher, '') ||
         ' | Title: ' || coalesce(title, '') || ' | Analysis: ' || coalesce(description, '') || ' ' ||
         coalesce(sentiment_reasoning, '') AS t
  FROM news_articles
), n AS (
  SELECT *, CASE WHEN length(t) = 0 THEN 0 WHEN length(t) <= 300 THEN 1 ELSE CAST(ceil(length(t) / 250.0) AS INTEGER) END AS total
  FROM d
)
SELECT article_id, CAST(i AS INTEGER) AS chunk_index, 'emb_' || article_id || '_' || CAST(i AS VARCHAR) AS embedding_id,
       ticker, substring(t, i * 250 + 1, 300) AS chunk_text, CAST(total AS INTEGER) AS total_chunks
FROM n, range(0, total) AS r(i)
