WITH g AS ({{recon_gateway_payments}}),
byq AS (SELECT quote_key, min(risk_key) AS rk FROM quote_records GROUP BY quote_key),
byp AS (SELECT policy_number, min(risk_key) AS rk FROM policy_transactions
        WHERE policy_number IS NOT NULL GROUP BY policy_number),
fixed AS (
  SELECT g.*, COALESCE(byq.rk, byp.rk) AS new_risk
  FROM g
  LEFT JOIN byq ON byq.quote_key = CASE WHEN regexp_full_match(trim(g.quote_id), '[+-]?[0-9]+')
                                        THEN TRY_CAST(trim(g.quote_id) AS BIGINT) END
  LEFT JOIN byp ON byp.policy_number = g.policy_quote
)
SELECT f.gateway_id, COALESCE(f.client_key, r.client_key) AS client_key, f.amount, f.created_at,
       CAST(f.new_risk AS VARCHAR) AS risk_id, f.renewal_sequence, f.quote_id, f.metadata,
       f.transaction_ref, f.row_id, f.policy_quote
FROM fixed f LEFT JOIN risks r ON r.risk_key = f.new_risk
