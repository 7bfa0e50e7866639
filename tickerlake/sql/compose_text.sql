-- Labelled document text of every article; null fields as empty text.
SELECT article_id, ticker, full_text, CAST(length(full_text) AS INTEGER) AS n_chars FROM (
  SELECT article_id, ticker,
         'Ticker: ' || coalesce(ticker, '') || ' | Publisher: ' || coalesce(publisher, '') ||
         ' | Title: ' || coalesce(title, '') || ' | Analysis: ' || coalesce(description, '') || ' ' ||
         coalesce(sentiment_reasoning, '') AS full_text
  FROM news_articles)
