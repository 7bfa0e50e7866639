-- Selectable tickers: six defaults in order, then other company tickers ascending, with display names.
WITH d(position, ticker) AS (VALUES (1, 'NVDA'), (2, 'AAPL'), (3, 'MSFT'), (4, 'AMZN'), (5, 'GOOGL'), (6, 'TSLA')),
f(ticker, fname) AS (VALUES ('NVDA', 'NVIDIA Corporation'), ('AAPL', 'Apple Inc.'), ('MSFT', 'Microsoft Corporation'),
  ('AMZN', 'Amazon.com Inc.'), ('GOOGL', 'Alphabet Inc.'), ('TSLA', 'Tesla Inc.'), ('META', 'Meta Platforms Inc.'),
  ('AMD', 'Advanced Micro Devices'), ('NFLX', 'Netflix Inc.'), ('QQQ', 'Invesco QQQ Trust'), ('SPY', 'SPDR S&P 500 ETF'),
  ('VXUS', 'Vanguard Total International Stock ETF')),
n AS (SELECT ticker, max(CASE WHEN name <> '' THEN name END) AS stored FROM companies GROUP BY ticker),
o AS (SELECT CAST(6 + row_number() OVER (ORDER BY ticker) AS INTEGER) AS position, ticker
      FROM n WHERE ticker NOT IN (SELECT ticker FROM d)),
l AS (SELECT position, ticker FROM d UNION ALL SELECT position, ticker FROM o)
SELECT l.position, l.ticker, coalesce(n.stored, f.fname, l.ticker || ' Corp') AS name,
       l.ticker || ' — ' || coalesce(n.stored, f.fname, l.ticker || ' Corp') AS label
FROM l LEFT JOIN n ON n.ticker = l.ticker LEFT JOIN f ON f.ticker = l.ticker
