-- For every typed symbol without a company, the companies at its smallest edit distance, up to two.
WITH typed AS (
    SELECT DISTINCT upper(regexp_replace(ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS symbol
    FROM (SELECT ticker FROM watchlist_changes UNION ALL SELECT ticker FROM search_requests
          UNION ALL SELECT ticker FROM api_responses)
), pairs AS (
    SELECT symbol, ticker AS suggestion, levenshtein(symbol, ticker) AS distance, name
    FROM typed, companies WHERE symbol <> '' AND symbol NOT IN (SELECT ticker FROM companies)
)
SELECT symbol, suggestion, distance, name FROM pairs WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY symbol)
