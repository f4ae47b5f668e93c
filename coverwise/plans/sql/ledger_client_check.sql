SELECT e.ledger_code, CAST(date_trunc('month', e.entry_at) AS DATE) AS month,
       count(*) FILTER (WHERE e.client_key IS NULL) AS missing,
       count(*) FILTER (WHERE e.client_key IS NOT NULL) AS unknown,
       CAST(sum(e.amount) AS DECIMAL(18,2)) AS amount
FROM sales_ledger e
WHERE e.client_key IS NULL OR e.client_key NOT IN (SELECT client_key FROM policyholders)
GROUP BY ALL
