-- Row-level watchlist changes between each version and the next lower version present.
WITH h AS (SELECT DISTINCT * FROM watchlist_history),
v AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM (SELECT DISTINCT version FROM h)),
p AS (SELECT * FROM v WHERE prev IS NOT NULL),
n AS (SELECT p.version AS cv, h.* EXCLUDE (version) FROM p JOIN h ON h.version = p.version),
o AS (SELECT p.version AS cv, h.* EXCLUDE (version) FROM p JOIN h ON h.version = p.prev),
j AS (
  SELECT coalesce(n.cv, o.cv) AS cv, coalesce(n.watchlist_id, o.watchlist_id) AS watchlist_id,
         coalesce(n.ticker, o.ticker) AS ticker, n.watchlist_id IS NOT NULL AS has_new, o.watchlist_id IS NOT NULL AS has_old,
         n.target_buy_price AS nb, n.target_sell_price AS ns, n.notes AS nn, n.added_at AS na,
         o.target_buy_price AS ob, o.target_sell_price AS os, o.notes AS onn, o.added_at AS oa
  FROM n FULL OUTER JOIN o ON n.cv = o.cv AND n.watchlist_id = o.watchlist_id AND n.ticker = o.ticker
)
SELECT CAST(cv AS INTEGER) AS _commit_version, 'insert' AS _change_type, watchlist_id, ticker, nb AS target_buy_price, ns AS target_sell_price, nn AS notes, na AS added_at FROM j WHERE NOT has_old
UNION ALL
SELECT CAST(cv AS INTEGER), 'delete', watchlist_id, ticker, ob, os, onn, oa FROM j WHERE NOT has_new
UNION ALL
SELECT CAST(cv AS INTEGER), 'update_preimage', watchlist_id, ticker, ob, os, onn, oa FROM j
WHERE has_new AND has_old AND (nb IS DISTINCT FROM ob OR ns IS DISTINCT FROM os OR nn IS DISTINCT FROM onn OR na IS DISTINCT FROM oa)
UNION ALL
SELECT CAST(cv AS INTEGER), 'update_postimage', watchlist_id, ticker, nb, ns, nn, na FROM j
WHERE has_new AND has_old AND (nb IS DISTINCT FROM ob OR ns IS DISTINCT FROM os OR nn IS DISTINCT FROM onn OR na IS DISTINCT FROM oa)
