WITH merged AS (
  SELECT * FROM settlement_results
  WHERE feed = 'snapshot' AND transaction_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 365 DAY
  UNION ALL
  SELECT * FROM settlement_results
  WHERE feed = 'today'
    AND settlement_id NOT IN (SELECT settlement_id FROM settlement_results WHERE feed = 'snapshot')
)
SELECT CAST(transaction_at AS DATE) AS day, card_scheme, count(*) AS lines,
       CAST(sum(amount) FILTER (WHERE refund IS DISTINCT FROM 1) AS DECIMAL(18,2)) AS payments,
       CAST(sum(amount) FILTER (WHERE refund = 1) AS DECIMAL(18,2)) AS refunds,
       CAST(sum(CASE WHEN refund = 1 THEN -amount ELSE amount END) AS DECIMAL(18,2)) AS net
FROM merged
GROUP BY ALL
