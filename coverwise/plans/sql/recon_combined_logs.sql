SELECT log_id, transaction_at, risk_key, quote_key, renewal_seq, amendment_seq
FROM payment_logs
WHERE feed = 'snapshot' AND transaction_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 365 DAY
UNION ALL
SELECT log_id, transaction_at, risk_key, quote_key, renewal_seq, amendment_seq
FROM payment_logs
WHERE feed = 'today'
  AND log_id NOT IN (SELECT log_id FROM payment_logs WHERE feed = 'snapshot')
