WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY settlement_id) AS rn
  FROM {{recon_settlements}}
)
SELECT client_key,
       max(amount_signed) FILTER (WHERE rn = 1) AS amount_1,
       max(amount_signed) FILTER (WHERE rn = 2) AS amount_2,
       max(amount_signed) FILTER (WHERE rn = 3) AS amount_3,
       max(amount_signed) FILTER (WHERE rn = 4) AS amount_4,
       max(amount_signed) FILTER (WHERE rn = 5) AS amount_5,
       max(amount_signed) FILTER (WHERE rn = 6) AS amount_6,
       max(amount_signed) FILTER (WHERE rn = 7) AS amount_7,
       max(amount_signed) FILTER (WHERE rn = 8) AS amount_8,
       max(amount_signed) FILTER (WHERE rn = 9) AS amount_9,
       max(amount_signed) FILTER (WHERE rn = 10) AS amount_10,
       max(transaction_date) FILTER (WHERE rn = 1) AS date_1,
       max(transaction_date) FILTER (WHERE rn = 2) AS date_2,
       max(transaction_date) FILTER (WHERE rn = 3) AS date_3,
       max(transaction_date) FILTER (WHERE rn = 4) AS date_4,
       max(transaction_date) FILTER (WHERE rn = 5) AS date_5,
       max(transaction_date) FILTER (WHERE rn = 6) AS date_6,
       max(transaction_date) FILTER (WHERE rn = 7) AS date_7,
       max(transaction_date) FILTER (WHERE rn = 8) AS date_8,
       max(transaction_date) FILTER (WHERE rn = 9) AS date_9,
       max(transaction_date) FILTER (WHERE rn = 10) AS date_10,
       max(policy_number) FILTER (WHERE rn = 1) AS policy_1,
       max(policy_number) FILTER (WHERE rn = 2) AS policy_2,
       max(policy_number) FILTER (WHERE rn = 3) AS policy_3,
       max(policy_number) FILTER (WHERE rn = 4) AS policy_4,
       max(policy_number) FILTER (WHERE rn = 5) AS policy_5,
       max(policy_number) FILTER (WHERE rn = 6) AS policy_6,
       max(policy_number) FILTER (WHERE rn = 7) AS policy_7,
       max(policy_number) FILTER (WHERE rn = 8) AS policy_8,
       max(policy_number) FILTER (WHERE rn = 9) AS policy_9,
       max(policy_number) FILTER (WHERE rn = 10) AS policy_10,
       CAST(sum(amount_signed) FILTER (WHERE rn <= 10) AS DECIMAL(18,2)) AS settlement_total
FROM numbered
GROUP BY client_key
