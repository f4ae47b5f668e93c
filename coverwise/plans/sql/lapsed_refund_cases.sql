WITH found AS (
  SELECT 'lapsed_botched' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_botched}}
  UNION ALL
  SELECT 'lapsed_botched_corrections' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_botched_corrections}}
  UNION ALL
  SELECT 'lapsed_corrections' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_corrections}}
  UNION ALL
  SELECT 'lapsed_genuine' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_genuine}}
  UNION ALL
  SELECT 'lapsed_next_amendment' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_next_amendment}}
  UNION ALL
  SELECT 'lapsed_next_corrections' AS rule, risk_key, renewal_seq, row_hash, paid_amount, entry_at FROM {{lapsed_next_corrections}}
),
lines AS (SELECT DISTINCT risk_key, renewal_seq, row_hash, COALESCE(paid_amount, 0) AS paid, entry_at FROM found),
named AS (SELECT risk_key, renewal_seq, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules FROM found GROUP BY ALL)
SELECT l.risk_key, l.renewal_seq, any_value((SELECT min(client_key) FROM risks r WHERE r.risk_key = l.risk_key)) AS client_key,
       count(*) AS lines, CAST(sum(paid) AS DECIMAL(18, 2)) AS paid,
       min(entry_at) AS first_entry_at, max(entry_at) AS last_entry_at, any_value(rules) AS rules
FROM lines l JOIN named n ON n.risk_key = l.risk_key AND n.renewal_seq = l.renewal_seq
GROUP BY l.risk_key, l.renewal_seq
