SELECT 'ledger_codes' AS table_name, (SELECT count(*) FROM ledger_codes) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_codes)) AS distinct_rows
UNION ALL
SELECT 'policyholders' AS table_name, (SELECT count(*) FROM policyholders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM policyholders)) AS distinct_rows
UNION ALL
SELECT 'risks' AS table_name, (SELECT count(*) FROM risks) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM risks)) AS distinct_rows
UNION ALL
SELECT 'quote_records' AS table_name, (SELECT count(*) FROM quote_records) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_records)) AS distinct_rows
UNION ALL
SELECT 'payment_logs' AS table_name, (SELECT count(*) FROM payment_logs) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_logs)) AS distinct_rows
UNION ALL
SELECT 'settlement_results' AS table_name, (SELECT count(*) FROM settlement_results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM settlement_results)) AS distinct_rows
UNION ALL
SELECT 'sales_ledger' AS table_name, (SELECT count(*) FROM sales_ledger) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_ledger)) AS distinct_rows
UNION ALL
SELECT 'policy_transactions' AS table_name, (SELECT count(*) FROM policy_transactions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_transactions)) AS distinct_rows
UNION ALL
SELECT 'insurer_ledger' AS table_name, (SELECT count(*) FROM insurer_ledger) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM insurer_ledger)) AS distinct_rows
UNION ALL
SELECT 'web_transactions' AS table_name, (SELECT count(*) FROM web_transactions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM web_transactions)) AS distinct_rows
UNION ALL
SELECT 'gateway_transactions' AS table_name, (SELECT count(*) FROM gateway_transactions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_transactions)) AS distinct_rows
UNION ALL
SELECT 'email_events' AS table_name, (SELECT count(*) FROM email_events) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM email_events)) AS distinct_rows
