-- Per ticker, bullish, bearish and neutral article counts.
WITH l AS (
  SELECT ticker, CASE WHEN contains(lower(sentiment), 'bull') THEN 'BULLISH'
                      WHEN contains(lower(sentiment), 'bear') THEN 'BEARISH' ELSE 'NEUTRAL' END AS label
  FROM news_articles
)
SELECT ticker, count(*) FILTER (WHERE label = 'BULLISH') AS bullish,
       count(*) FILTER (WHERE label = 'BEARISH') AS bearish,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral, count(*) AS articles
FROM l GROUP BY ticker
