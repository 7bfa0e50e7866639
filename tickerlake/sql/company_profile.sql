-- Profile card text: market cap in T or B, P/E with an x, shortened description.
SELECT ticker, name, sector, industry,
       CASE WHEN coalesce(market_cap, 0) > 1e11 THEN '$' || printf('%.2f', coalesce(market_cap, 0) / 1e12) || 'T'
            WHEN coalesce(market_cap, 0) > 0 THEN '$' || printf('%.1f', coalesce(market_cap, 0) / 1e9) || 'B'
            ELSE 'N/A' END AS market_cap_text,
       CASE WHEN coalesce(pe_ratio, 0) > 0 THEN printf('%.1f', pe_ratio) || 'x' ELSE 'N/A' END AS pe_text,
       CASE WHEN length(coalesce(description, '')) > 180 THEN substring(description, 1, 180) || '...'
            ELSE coalesce(description, '') END AS description_short
FROM companies
