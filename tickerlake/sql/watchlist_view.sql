-- Current watchlists with company names and positions.
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
j AS (SELECT cur.*, c.name AS cname, c.sector AS csector FROM cur LEFT JOIN companies c ON c.ticker = cur.ticker)
SELECT watchlist_id, ticker, coalesce(cname, ticker) AS name, csector AS sector, target_buy_price, target_sell_price,
       notes, added_at,
       CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY added_at DESC, ticker) AS INTEGER) AS position
FROM j
