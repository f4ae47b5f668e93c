SELECT p.risk_key, p.renewal_seq, p.amendment_seq, p.policy_number, p.loaded_at, p.effective_at, p.expires_at,
       l.entry_at, l.text, l.paid_amount, l.premium, p.payment_total, p.transaction_type, p.transaction_sub_type,
       'Overpayment' AS category, l.insurer, 'Overpayment' AS label, l.row_hash
FROM {{lapsed_ledger}} l
JOIN policy_transactions p ON p.risk_key = l.risk_key AND p.renewal_seq = l.renewal_seq
AND p.amendment_seq = l.amendment_seq
WHERE p.effective_at IS NOT NULL AND l.entry_at = p.effective_at
  AND p.transaction_type IN ('Renewal Invite (Lapsed)', 'Renewal Invited (Botched)')
