-- First number and recommendation word of every prompt.
SELECT prompt_seq,
       CASE WHEN regexp_extract(prompt, '([0-9]+(?:\.[0-9]+)?)', 1) = '' THEN NULL
            ELSE CAST(regexp_extract(prompt, '([0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) END AS buy_target,
       CASE WHEN contains(lower(prompt), 'buy') THEN 'BUY' WHEN contains(lower(prompt), 'sell') THEN 'SELL'
            ELSE 'HOLD' END AS recommendation
FROM agent_prompts
