-- Size, compounded value, volatility, beta and share of bullish news of every current watchlist.
WITH members AS (
    SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)
), closes AS (
    SELECT ticker, CAST(snapshot_time AS DATE) AS day, close_price FROM price_snapshots
    QUALIFY row_number() OVER (PARTITION BY ticker, CAST(snapshot_time AS DATE) ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
), moves AS (
    SELECT ticker, day, close_price, lag(close_price) OVER (PARTITION BY ticker ORDER BY day) AS previous FROM closes
), returns AS (
    SELECT ticker, day, close_price / previous - 1 AS r FROM moves WHERE previous <> 0
), daily AS (
    SELECT watchlist_id, day, avg(r) AS r, any_value(m) AS m
    FROM members JOIN returns USING (ticker) JOIN (SELECT day, avg(r) AS m FROM returns GROUP BY day) USING (day)
    GROUP BY watchlist_id, day
), figures AS (
    SELECT watchlist_id, count(*) AS return_days, 10000 * product(1 + r) AS final_equity, stddev_samp(r) AS volatility,
           CASE WHEN var_samp(m) > 0 THEN covar_samp(r, m) / var_samp(m) END AS beta
    FROM daily GROUP BY watchlist_id
), news AS (
    SELECT ticker, count(*) AS articles, count(*) FILTER (lower(sentiment) LIKE '%bull%') AS bullish
    FROM (SELECT DISTINCT ON (article_id) * FROM news_articles) GROUP BY ticker
), held AS (
    SELECT watchlist_id, count(*) AS assets, 100.0 * sum(bullish) / sum(articles) AS bullish_pct
    FROM members LEFT JOIN news USING (ticker) GROUP BY watchlist_id
)
SELECT watchlist_id, assets, coalesce(return_days, 0) AS return_days, coalesce(final_equity, 10000) AS final_equity,
       volatility, beta, bullish_pct
FROM held LEFT JOIN figures USING (watchlist_id)
