WITH latest AS (
  SELECT * FROM gateway_transactions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, status DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, created_at, status, amount,
       merchant_account_id, processor_response_code, gateway_rejection_reason
FROM latest
WHERE status IN ('processor_declined', 'gateway_rejected')
ORDER BY created_at DESC, id
LIMIT 1000
