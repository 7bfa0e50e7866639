-- Every 'add' applied: the last add per key sets targets and notes (nulls too); new keys take the first add's time.
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM watchlist_history WHERE version = (SELECT max(version) FROM watchlist_history)),
a AS (
  SELECT * FROM (SELECT watchlist_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t, change_seq,
                        target_buy_price, target_sell_price, notes, submitted_at
                 FROM watchlist_changes WHERE action = 'add')
  WHERE regexp_matches(t, '^\pL+$')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY watchlist_id, t ORDER BY change_seq DESC) AS last_rn,
         min(submitted_at) OVER (PARTITION BY watchlist_id, t) AS min_at,
         first_value(submitted_at) OVER (PARTITION BY watchlist_id, t ORDER BY change_seq) AS first_at
  FROM a
), l AS (SELECT * FROM r WHERE last_rn = 1)
SELECT coalesce(cur.watchlist_id, l.watchlist_id) AS watchlist_id, coalesce(cur.ticker, l.t) AS ticker,
       CASE WHEN l.t IS NULL THEN cur.target_buy_price ELSE l.target_buy_price END AS target_buy_price,
       CASE WHEN l.t IS NULL THEN cur.target_sell_price ELSE l.target_sell_price END AS target_sell_price,
       CASE WHEN l.t IS NULL THEN cur.notes ELSE l.notes END AS notes,
       CASE WHEN cur.ticker IS NULL THEN l.first_at ELSE cur.added_at END AS added_at
FROM cur FULL OUTER JOIN l ON l.watchlist_id = cur.watchlist_id AND l.t = cur.ticker
