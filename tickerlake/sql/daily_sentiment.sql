-- Per ticker and UTC publish day, bullish, bearish and neutral article counts.
WITH l AS (
  SELECT ticker, CAST(timezone('UTC', published_utc) AS DATE) AS day,
         CASE WHEN contains(lower(sentiment), 'bull') THEN 'BULLISH'
              WHEN contains(lower(sentiment), 'bear') THEN 'BEARISH' ELSE 'NEUTRAL' END AS label
  FROM news_articles WHERE published_utc IS NOT NULL
)
SELECT ticker, day, count(*) FILTER (WHERE label = 'BULLISH') AS bullish,
       count(*) FILTER (WHERE label = 'BEARISH') AS bearish, count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral
FROM l GROUP BY ticker, day
