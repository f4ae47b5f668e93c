SELECT CASE WHEN price_match_key IS NOT NULL AND blocked = 1 THEN 'A-Quote (Direct Matched) : Blocked'
            WHEN price_match_key IS NOT NULL THEN 'A-Quote (Direct Matched)'
            WHEN blocked = 1 THEN 'A-Quote : Blocked' ELSE 'A-Quote' END AS transaction_sub_type,
       loaded_at, changed_at, quote_key, risk_key, 0 AS renewal_seq, 0 AS amendment_seq,
       CAST(NULL AS VARCHAR) AS risk_linker_next, 'Unknown' AS delivery_method,
       upper(quote_operator) AS quote_operator,
       CASE WHEN media_code = 224 AND quote_operator = 'INET' THEN 'Aggregator'
            WHEN quote_operator = 'INET' THEN 'Internet'
            WHEN quote_operator IS NOT NULL THEN 'Call Centre' END AS quote_channel,
       'Aggregator' AS initial_channel,
       CASE WHEN media_code = 224 AND quote_operator = 'INET' AND click_through_at IS NULL THEN 'Aggregator'
            WHEN quote_operator = 'INET' AND COALESCE(followup_operator, '') IN ('', 'INET') THEN 'Internet'
            WHEN COALESCE(followup_operator, '') NOT IN ('', 'INET') THEN 'Call Centre' END AS last_touch_channel,
       upper(sale_operator) AS sale_operator,
       CASE WHEN sale_operator = 'INET' THEN 'Internet'
            WHEN sale_operator IS NOT NULL THEN 'Call Centre' END AS sale_channel
FROM quote_records
