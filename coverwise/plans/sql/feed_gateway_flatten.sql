SELECT id, order_id, merchant_account_id, status, created_at, authorized_transaction_id, amount,
       refunded_transaction_id, refund_id,
       CASE WHEN status_history[-1].status = 'settled' THEN status_history[-1].timestamp END AS settlement_date,
       credit_card.card_type AS credit_card_type,
       credit_card.bin || '******' || credit_card.last_4 AS masked_cc_number,
       gateway_rejection_reason, customer.first_name AS customer_first_name,
       customer.last_name AS customer_last_name, processor_authorization_code, processor_response_code,
       processor_response_text, payment_instrument_type, service_fee_amount, wallet.fee AS wallet_fee, tax_amount
FROM gateway_transactions
