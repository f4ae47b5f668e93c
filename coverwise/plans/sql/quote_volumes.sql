SELECT 'A-Quote' AS transaction_type,
       CASE WHEN price_match_key IS NOT NULL AND blocked = 1 THEN 'A-Quote (Direct Matched) : Blocked'
            WHEN price_match_key IS NOT NULL THEN 'A-Quote (Direct Matched)'
            WHEN blocked = 1 THEN 'A-Quote : Blocked' ELSE 'A-Quote' END AS transaction_sub_type,
       quote_effective_at, loaded_at AS quote_loaded_at, changed_at AS quote_changed_at,
       CAST(NULL AS INTEGER) AS ptx_personal_score, CAST(NULL AS INTEGER) AS ptx_address_score,
       click_through_at, CAST(click_through_at AS DATE) AS acceptance_date, effective_at,
       quote_effective_at + INTERVAL 28 DAY AS expiry_at, quote_effective_at + INTERVAL 28 DAY AS expiry_loaded_at,
       loaded_at, changed_at
FROM quote_records
