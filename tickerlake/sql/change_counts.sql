-- Watchlist change rows per change type and ticker.
WITH h AS (SELECT DISTINCT * FROM watchlist_history),
v AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM (SELECT DISTINCT version FROM h)),
p AS (SELECT * FROM v WHERE prev IS NOT NULL),
n AS (SELECT p.version AS cv, h.* EXCLUDE (version) FROM p JOIN h ON h.version = p.version),
o AS (SELECT p.version AS cv, h.* EXCLUDE (version) FROM p JOIN h ON h.version = p.prev),
j AS (
  SELECT coalesce(n.ticker, o.ticker) AS ticker, n.watchlist_id IS NOT NULL AS has_new, o.watchlist_id IS NOT NULL AS has_old,
         (n.target_buy_price IS DISTINCT FROM o.target_buy_price OR n.target_sell_price IS DISTINCT FROM o.target_sell_price
          OR n.notes IS DISTINCT FROM o.notes OR n.added_at IS DISTINCT FROM o.added_at) AS diff
  FROM n FULL OUTER JOIN o ON n.cv = o.cv AND n.watchlist_id = o.watchlist_id AND n.ticker = o.ticker
), c AS (
  SELECT 'insert' AS t, ticker FROM j WHERE NOT has_old
  UNION ALL SELECT 'delete', ticker FROM j WHERE NOT has_new
  UNION ALL SELECT 'update_preimage', ticker FROM j WHERE has_new AND has_old AND diff
  UNION ALL SELECT 'update_postimage', ticker FROM j WHERE has_new AND has_old AND diff
)
SELECT t AS _change_type, ticker, count(*) AS count FROM c GROUP BY t, ticker
