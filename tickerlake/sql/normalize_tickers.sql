-- Cleaned raw symbols of watchlist edits with a validity flag.
SELECT change_seq, ticker AS raw_ticker, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
       coalesce(regexp_matches(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '^\pL+$'), false) AS valid
FROM watchlist_changes
