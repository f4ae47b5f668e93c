WITH g AS (
  SELECT * FROM {{gateway_payments_table}}
  WHERE merchant_account_id = 'cover_gbp' AND status = 'settled'
),
j AS (
  SELECT g.id AS gateway_id, ph.client_key, g.amount, g.created_at, w.metadata,
         CASE WHEN json_valid(w.metadata) THEN w.metadata END AS doc
  FROM g
  JOIN web_transactions w ON 'ins-' || CAST(w.transaction_id AS VARCHAR) = g.order_id
  LEFT JOIN policyholders ph ON ph.customer_key = w.customer_key
)
SELECT gateway_id, client_key, amount, created_at,
       json_extract_string(doc, '$.RiskId') AS risk_id,
       json_extract_string(doc, '$.RenewalSequence') AS renewal_sequence,
       json_extract_string(doc, '$.QuoteId') AS quote_id,
       metadata,
       json_extract_string(doc, '$.GatewayResponseData.TransactionId') AS transaction_ref,
       row_number() OVER (ORDER BY created_at, gateway_id) AS row_id,
       COALESCE(json_extract_string(doc, '$.PolicyNumber'), json_extract_string(doc, '$.QuoteId')) AS policy_quote
FROM j
