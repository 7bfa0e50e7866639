-- Free-form sentiment mapped to BULLISH, BEARISH or NEUTRAL.
SELECT article_id, ticker, sentiment,
       CASE WHEN contains(lower(sentiment), 'bull') THEN 'BULLISH'
            WHEN contains(lower(sentiment), 'bear') THEN 'BEARISH' ELSE 'NEUTRAL' END AS label
FROM news_articles
