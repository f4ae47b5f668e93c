WITH keyed AS (
  SELECT *, date_trunc('month', created_at) AS month
  FROM (SELECT f.*, COALESCE(id, '') || '-' || COALESCE(order_id, '') || '-' || COALESCE(status, '') AS row_id,
               CASE WHEN refunded_transaction_id IS NOT NULL THEN -amount ELSE amount END AS signed
        FROM {{feed_gateway_flatten}} f)
)
SELECT id, order_id, merchant_account_id, status, created_at, authorized_transaction_id, signed AS amount,
       refunded_transaction_id, refund_id, settlement_date, credit_card_type, masked_cc_number,
       gateway_rejection_reason, customer_first_name, customer_last_name, processor_authorization_code,
       processor_response_code, processor_response_text, payment_instrument_type, service_fee_amount,
       wallet_fee, tax_amount, row_id
FROM keyed
QUALIFY month = min(month) OVER (PARTITION BY id)
