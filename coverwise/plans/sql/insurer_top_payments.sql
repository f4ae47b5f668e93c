SELECT * FROM (
  SELECT 'paid_amount' AS measure, risk_key, renewal_seq, amendment_seq, entry_at, insurer, paid_amount AS value
  FROM insurer_ledger WHERE paid_amount IS NOT NULL
  ORDER BY paid_amount DESC, risk_key DESC, renewal_seq DESC, amendment_seq DESC, entry_at DESC, insurer DESC
  LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'premium' AS measure, risk_key, renewal_seq, amendment_seq, entry_at, insurer, premium AS value
  FROM insurer_ledger WHERE premium IS NOT NULL
  ORDER BY premium DESC, risk_key DESC, renewal_seq DESC, amendment_seq DESC, entry_at DESC, insurer DESC
  LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'deposit' AS measure, risk_key, renewal_seq, amendment_seq, entry_at, insurer, deposit AS value
  FROM insurer_ledger WHERE deposit IS NOT NULL
  ORDER BY deposit DESC, risk_key DESC, renewal_seq DESC, amendment_seq DESC, entry_at DESC, insurer DESC
  LIMIT 1)
