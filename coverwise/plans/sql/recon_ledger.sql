SELECT e.entry_id, e.policy_number, e.renewal_seq, e.amendment_seq,
       CAST(e.entry_at AS DATE) AS entry_date,
       CASE WHEN c.is_refund = 1 OR c.is_contra = 1 THEN -e.amount ELSE e.amount END AS amount_signed,
       ph.client_key
FROM sales_ledger e
JOIN ledger_codes c ON c.ledger_code = e.ledger_code AND c.reconcilable = 1
LEFT JOIN policyholders ph ON ph.client_key = e.client_key
WHERE e.entry_at >= TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 25 MONTH
  AND CAST(CAST(e.entry_at AS DATE) AS TIMESTAMP)
      BETWEEN TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 35 DAY AND TIMESTAMP '2025-12-31 12:00:00'
