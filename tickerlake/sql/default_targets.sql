-- Suggested targets from the current close (100 and 150 when it is 0 or null).  The exact value of the product is
-- rounded to cents, exact halves to the even digit; the fraction is split so that the comparison loses no bit.
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, snapshot_id DESC) rn
                 FROM price_snapshots) WHERE rn = 1
), p AS (
  SELECT ticker, close_price, side, x, floor(x) AS i, x - floor(x) AS f, floor((x - floor(x)) * 100) AS c
  FROM (SELECT ticker, close_price, 'buy' AS side, close_price * 0.95::DOUBLE AS x FROM q
        UNION ALL SELECT ticker, close_price, 'sell', close_price * 1.15::DOUBLE FROM q)
), d AS (
  SELECT *, (floor(f * 67108864) / 67108864 * 25 - (2 * c + 1) / 8) + (f - floor(f * 67108864) / 67108864) * 25 AS over FROM p
), r AS (
  SELECT ticker, close_price, side,
         (i * 100 + c + CASE WHEN over > 0 OR (over = 0 AND c % 2 = 1) THEN 1 ELSE 0 END) / 100 AS target FROM d
)
SELECT ticker, close_price,
       CASE WHEN close_price IS NULL OR close_price = 0 THEN 100.0 ELSE max(target) FILTER (WHERE side = 'buy') END AS target_buy,
       CASE WHEN close_price IS NULL OR close_price = 0 THEN 150.0 ELSE max(target) FILTER (WHERE side = 'sell') END AS target_sell
FROM r GROUP BY ticker, close_price
