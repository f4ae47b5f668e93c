WITH a AS ({{recon_settlement_slots}}),
b AS ({{recon_ledger_slots}}),
g AS ({{recon_gateway_slots}}),
d AS (SELECT min(transaction_date) AS d0 FROM {{recon_settlements}})
SELECT CASE WHEN COALESCE(b.ledger_total, 0) - COALESCE(a.settlement_total, 0) - COALESCE(g.gateway_total, 0) = 0 THEN 1 ELSE 0 END AS reconciled,
       TIMESTAMP '2025-12-31 12:00:00' AS loaded_at,
       COALESCE(a.client_key, b.client_key) AS client_key,
       substring(c.title, 1, 10) || ' ' || c.first_name || ' ' || c.surname AS full_name,
       strftime(a.date_1, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_1 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_1, 1, 10) || ' )' AS settlement_value_1,
       strftime(a.date_2, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_2 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_2, 1, 10) || ' )' AS settlement_value_2,
       strftime(a.date_3, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_3 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_3, 1, 10) || ' )' AS settlement_value_3,
       strftime(a.date_4, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_4 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_4, 1, 10) || ' )' AS settlement_value_4,
       strftime(a.date_5, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_5 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_5, 1, 10) || ' )' AS settlement_value_5,
       strftime(a.date_6, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_6 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_6, 1, 10) || ' )' AS settlement_value_6,
       strftime(a.date_7, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_7 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_7, 1, 10) || ' )' AS settlement_value_7,
       strftime(a.date_8, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_8 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_8, 1, 10) || ' )' AS settlement_value_8,
       strftime(a.date_9, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_9 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_9, 1, 10) || ' )' AS settlement_value_9,
       strftime(a.date_10, '%d/%m/%Y') || ': ' || chr(10) || CAST(a.amount_10 AS VARCHAR) || chr(10) || '( ' || substring(a.policy_10, 1, 10) || ' )' AS settlement_value_10,
       strftime(b.date_1, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_1 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_1, 1, 10) || ' )' AS ledger_value_1,
       strftime(b.date_2, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_2 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_2, 1, 10) || ' )' AS ledger_value_2,
       strftime(b.date_3, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_3 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_3, 1, 10) || ' )' AS ledger_value_3,
       strftime(b.date_4, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_4 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_4, 1, 10) || ' )' AS ledger_value_4,
       strftime(b.date_5, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_5 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_5, 1, 10) || ' )' AS ledger_value_5,
       strftime(b.date_6, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_6 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_6, 1, 10) || ' )' AS ledger_value_6,
       strftime(b.date_7, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_7 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_7, 1, 10) || ' )' AS ledger_value_7,
       strftime(b.date_8, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_8 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_8, 1, 10) || ' )' AS ledger_value_8,
       strftime(b.date_9, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_9 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_9, 1, 10) || ' )' AS ledger_value_9,
       strftime(b.date_10, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_10 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_10, 1, 10) || ' )' AS ledger_value_10,
       strftime(b.date_11, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_11 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_11, 1, 10) || ' )' AS ledger_value_11,
       strftime(b.date_12, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_12 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_12, 1, 10) || ' )' AS ledger_value_12,
       strftime(b.date_13, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_13 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_13, 1, 10) || ' )' AS ledger_value_13,
       strftime(b.date_14, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_14 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_14, 1, 10) || ' )' AS ledger_value_14,
       strftime(b.date_15, '%d/%m/%Y') || ': ' || chr(10) || CAST(b.amount_15 AS VARCHAR) || chr(10) || '( ' || substring(b.policy_15, 1, 10) || ' )' AS ledger_value_15,
       strftime(g.date_1, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_1 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_1, 1, 11), 'No Risk Key') || ' )' AS gateway_value_1,
       strftime(g.date_2, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_2 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_2, 1, 11), 'No Risk Key') || ' )' AS gateway_value_2,
       strftime(g.date_3, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_3 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_3, 1, 11), 'No Risk Key') || ' )' AS gateway_value_3,
       strftime(g.date_4, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_4 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_4, 1, 11), 'No Risk Key') || ' )' AS gateway_value_4,
       strftime(g.date_5, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_5 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_5, 1, 11), 'No Risk Key') || ' )' AS gateway_value_5,
       strftime(g.date_6, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_6 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_6, 1, 11), 'No Risk Key') || ' )' AS gateway_value_6,
       strftime(g.date_7, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_7 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_7, 1, 11), 'No Risk Key') || ' )' AS gateway_value_7,
       strftime(g.date_8, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_8 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_8, 1, 11), 'No Risk Key') || ' )' AS gateway_value_8,
       strftime(g.date_9, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_9 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_9, 1, 11), 'No Risk Key') || ' )' AS gateway_value_9,
       strftime(g.date_10, '%d/%m/%Y') || ': ' || chr(10) || CAST(g.amount_10 AS VARCHAR) || chr(10) || '( ' || COALESCE(substring(g.policy_10, 1, 11), 'No Risk Key') || ' )' AS gateway_value_10,
       COALESCE(a.date_10, a.date_9, a.date_8, a.date_7, a.date_6, a.date_5, a.date_4, a.date_3, a.date_2, a.date_1) AS latest_settlement_date,
       COALESCE(b.date_15, b.date_14, b.date_13, b.date_12, b.date_11, b.date_10, b.date_9, b.date_8, b.date_7, b.date_6, b.date_5, b.date_4, b.date_3, b.date_2, b.date_1) AS latest_ledger_date,
       COALESCE(g.date_10, g.date_9, g.date_8, g.date_7, g.date_6, g.date_5, g.date_4, g.date_3, g.date_2, g.date_1) AS latest_gateway_date,
       CASE WHEN COALESCE(b.date_15, b.date_14, b.date_13, b.date_12, b.date_11, b.date_10, b.date_9, b.date_8, b.date_7, b.date_6, b.date_5, b.date_4, b.date_3, b.date_2, b.date_1) IS NULL OR COALESCE(a.date_10, a.date_9, a.date_8, a.date_7, a.date_6, a.date_5, a.date_4, a.date_3, a.date_2, a.date_1) >= COALESCE(b.date_15, b.date_14, b.date_13, b.date_12, b.date_11, b.date_10, b.date_9, b.date_8, b.date_7, b.date_6, b.date_5, b.date_4, b.date_3, b.date_2, b.date_1) THEN COALESCE(a.date_10, a.date_9, a.date_8, a.date_7, a.date_6, a.date_5, a.date_4, a.date_3, a.date_2, a.date_1) ELSE COALESCE(b.date_15, b.date_14, b.date_13, b.date_12, b.date_11, b.date_10, b.date_9, b.date_8, b.date_7, b.date_6, b.date_5, b.date_4, b.date_3, b.date_2, b.date_1) END AS latest_date,
       a.settlement_total,
       b.ledger_total,
       g.gateway_total,
       CAST(COALESCE(b.ledger_total, 0) - COALESCE(a.settlement_total, 0) - COALESCE(g.gateway_total, 0) AS DECIMAL(18,2)) AS mismatch
FROM a FULL JOIN b ON a.client_key = b.client_key
LEFT JOIN g ON g.client_key = b.client_key
CROSS JOIN d
LEFT JOIN policyholders c ON c.client_key = COALESCE(a.client_key, b.client_key)
WHERE COALESCE(a.client_key, b.client_key) IS NOT NULL
  AND (a.date_2 IS NOT NULL OR b.date_1 IS NOT NULL OR a.date_1 <> d.d0)
  AND COALESCE(b.ledger_total, 0) - COALESCE(a.settlement_total, 0) <>
      COALESCE(CASE WHEN a.date_1 = d.d0 THEN -a.amount_1 END, 0) + COALESCE(CASE WHEN a.date_2 = d.d0 THEN -a.amount_2 END, 0) + COALESCE(CASE WHEN a.date_3 = d.d0 THEN -a.amount_3 END, 0) + COALESCE(CASE WHEN a.date_4 = d.d0 THEN -a.amount_4 END, 0) + COALESCE(CASE WHEN a.date_5 = d.d0 THEN -a.amount_5 END, 0) + COALESCE(CASE WHEN a.date_6 = d.d0 THEN -a.amount_6 END, 0) + COALESCE(CASE WHEN a.date_7 = d.d0 THEN -a.amount_7 END, 0) + COALESCE(CASE WHEN a.date_8 = d.d0 THEN -a.amount_8 END, 0) + COALESCE(CASE WHEN a.date_9 = d.d0 THEN -a.amount_9 END, 0) + COALESCE(CASE WHEN a.date_10 = d.d0 THEN -a.amount_10 END, 0)
