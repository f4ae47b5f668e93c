SELECT * FROM policy_transactions
WHERE loaded_at < TIMESTAMP '2025-12-01 00:00:00' AND loaded_at < TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 31 DAY
UNION ALL
SELECT * FROM policy_transactions
WHERE loaded_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 31 DAY
