WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY entry_id) AS rn
  FROM {{recon_ledger}}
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
       max(amount_signed) FILTER (WHERE rn = 11) AS amount_11,
       max(amount_signed) FILTER (WHERE rn = 12) AS amount_12,
       max(amount_signed) FILTER (WHERE rn = 13) AS amount_13,
       max(amount_signed) FILTER (WHERE rn = 14) AS amount_14,
       max(amount_signed) FILTER (WHERE rn = 15) AS amount_15,
       max(entry_date) FILTER (WHERE rn = 1) AS date_1,
       max(entry_date) FILTER (WHERE rn = 2) AS date_2,
       max(entry_date) FILTER (WHERE rn = 3) AS date_3,
       max(entry_date) FILTER (WHERE rn = 4) AS date_4,
       max(entry_date) FILTER (WHERE rn = 5) AS date_5,
       max(entry_date) FILTER (WHERE rn = 6) AS date_6,
       max(entry_date) FILTER (WHERE rn = 7) AS date_7,
       max(entry_date) FILTER (WHERE rn = 8) AS date_8,
       max(entry_date) FILTER (WHERE rn = 9) AS date_9,
       max(entry_date) FILTER (WHERE rn = 10) AS date_10,
       max(entry_date) FILTER (WHERE rn = 11) AS date_11,
       max(entry_date) FILTER (WHERE rn = 12) AS date_12,
       max(entry_date) FILTER (WHERE rn = 13) AS date_13,
       max(entry_date) FILTER (WHERE rn = 14) AS date_14,
       max(entry_date) FILTER (WHERE rn = 15) AS date_15,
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
       max(policy_number) FILTER (WHERE rn = 11) AS policy_11,
       max(policy_number) FILTER (WHERE rn = 12) AS policy_12,
       max(policy_number) FILTER (WHERE rn = 13) AS policy_13,
       max(policy_number) FILTER (WHERE rn = 14) AS policy_14,
       max(policy_number) FILTER (WHERE rn = 15) AS policy_15,
       CAST(sum(amount_signed) FILTER (WHERE rn <= 15) AS DECIMAL(18,2)) AS ledger_total
FROM numbered
GROUP BY client_key
