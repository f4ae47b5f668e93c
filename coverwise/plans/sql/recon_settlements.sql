WITH logs AS ({{recon_combined_logs}}),
lines AS (
  SELECT * FROM {{recon_combined_settlements}}
  WHERE transaction_at BETWEEN TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 35 DAY
                           AND TIMESTAMP '2025-12-31 12:00:00'
),
quote AS (
  SELECT quote_key, risk_key, client_key FROM quote_records
  QUALIFY row_number() OVER (PARTITION BY quote_key
      ORDER BY loaded_at DESC NULLS LAST, risk_key DESC NULLS LAST, client_key DESC NULLS LAST) = 1
),
pol AS (
  SELECT risk_key, renewal_seq, amendment_seq, min(policy_number) AS policy_number
  FROM policy_transactions GROUP BY risk_key, renewal_seq, amendment_seq
)
SELECT s.settlement_id,
       CAST(s.transaction_at AS DATE) AS transaction_date,
       s.amount,
       COALESCE(r.risk_key, q.risk_key) AS risk_key,
       COALESCE(l.renewal_seq, 0) AS renewal_seq,
       COALESCE(l.amendment_seq, 0) AS amendment_seq,
       COALESCE(r.client_key, q.client_key) AS client_key,
       CASE WHEN s.refund = 1 THEN -s.amount ELSE s.amount END AS amount_signed,
       COALESCE(p.policy_number, CAST(q.quote_key AS VARCHAR)) AS policy_number,
       l.log_id
FROM lines s
LEFT JOIN logs l ON l.log_id = s.ref_log_id
LEFT JOIN risks r ON r.risk_key = l.risk_key
LEFT JOIN quote q ON q.quote_key = l.quote_key
LEFT JOIN pol p ON p.risk_key = COALESCE(r.risk_key, q.risk_key)
               AND p.renewal_seq = COALESCE(l.renewal_seq, 0)
               AND p.amendment_seq = COALESCE(l.amendment_seq, 0)
