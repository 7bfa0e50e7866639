-- The 20 newest articles across each current watchlist's tickers.
WITH cur AS (SELECT DISTINCT watchlist_id, ticker FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
j AS (SELECT cur.watchlist_id, a.article_id, a.ticker, a.title, a.publisher, a.published_utc
      FROM cur JOIN news_articles a ON a.ticker = cur.ticker)
SELECT watchlist_id, rank, article_id, ticker, title, publisher, published_utc FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY published_utc DESC NULLS FIRST, article_id) AS INTEGER) AS rank FROM j
) WHERE rank <= 20
