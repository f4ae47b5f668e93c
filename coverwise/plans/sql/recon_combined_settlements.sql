WITH merged AS (
  SELECT settlement_id, transaction_at, amount, refund, reference
  FROM settlement_results
  WHERE feed = 'snapshot' AND transaction_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 365 DAY
  UNION ALL
  SELECT settlement_id, transaction_at, amount, refund, reference
  FROM settlement_results
  WHERE feed = 'today'
    AND settlement_id NOT IN (SELECT settlement_id FROM settlement_results WHERE feed = 'snapshot')
)
SELECT settlement_id, transaction_at, amount, refund, reference,
       TRY_CAST(trim(reference) AS BIGINT) AS ref_log_id
FROM merged
WHERE regexp_full_match(trim(reference), '[+-]?[0-9]+')
  AND TRY_CAST(trim(reference) AS BIGINT) IS NOT NULL
