-- Last quote at or before each article's publication, first quote after it, and the move between them.
SELECT a.article_id, a.ticker,
       CASE WHEN lower(a.sentiment) LIKE '%bull%' THEN 'BULLISH' WHEN lower(a.sentiment) LIKE '%bear%' THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS label,
       a.published_utc, b.snapshot_time AS time_before, b.close_price AS close_before,
       n.snapshot_time AS time_after, n.close_price AS close_after,
       CASE WHEN b.close_price <> 0 THEN (n.close_price - b.close_price) / b.close_price * 100 END AS move_pct
FROM news_articles a,
     LATERAL (SELECT * FROM price_snapshots p WHERE p.ticker = a.ticker AND p.snapshot_time <= a.published_utc
              ORDER BY snapshot_time DESC, snapshot_id DESC LIMIT 1) b,
     LATERAL (SELECT * FROM price_snapshots p WHERE p.ticker = a.ticker AND p.snapshot_time > a.published_utc
              ORDER BY snapshot_time, snapshot_id LIMIT 1) n
