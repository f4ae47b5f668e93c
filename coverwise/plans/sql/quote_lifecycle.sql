SELECT quote_key, risk_key,
       CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN accepted_at IS NOT NULL THEN 'sold'
            WHEN click_through_at IS NOT NULL THEN 'clicked' ELSE 'quoted' END AS stage,
       'A-Quote' || CASE WHEN price_match_key IS NULL THEN '' ELSE ' (Direct Matched)' END
                 || CASE WHEN blocked = 1 THEN ' : Blocked' ELSE '' END AS transaction_sub_type,
       CASE WHEN quote_operator <> 'INET' THEN 'Call Centre'
            WHEN quote_operator = 'INET' AND media_code = 224 THEN 'Aggregator'
            WHEN quote_operator = 'INET' THEN 'Internet' END AS quote_channel,
       CASE WHEN media_code = 224 AND quote_operator = 'INET' AND click_through_at IS NULL THEN 'Aggregator'
            WHEN COALESCE(followup_operator, '') NOT IN ('', 'INET') THEN 'Call Centre'
            WHEN quote_operator = 'INET' THEN 'Internet' END AS last_touch_channel,
       CASE sale_operator WHEN 'INET' THEN 'Internet' ELSE CASE WHEN sale_operator IS NOT NULL THEN 'Call Centre' END END AS sale_channel,
       upper(quote_operator) AS quote_operator, upper(sale_operator) AS sale_operator,
       upper(transaction_operator) AS transaction_operator,
       client_key, aggregator_client_key, campaign_client_key, visitor_id, price_match_key,
       loaded_at, changed_at, quote_effective_at, quote_effective_at + INTERVAL 28 DAY AS expiry_at,
       click_through_at, effective_at, accepted_at, inception_at, policy_expires_at, cancelled_at
FROM quote_records
