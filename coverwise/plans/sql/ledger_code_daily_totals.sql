SELECT CAST(e.entry_at AS DATE) AS entry_date, e.ledger_code, count(*) AS entries,
       CAST(sum(e.amount) AS DECIMAL(18,2)) AS gross,
       CAST(sum(CASE WHEN c.is_refund = 1 OR c.is_contra = 1 THEN -e.amount ELSE e.amount END) AS DECIMAL(18,2)) AS signed,
       max(CASE WHEN c.ledger_code IS NOT NULL THEN 1 ELSE 0 END) AS known,
       max(c.reconcilable) AS reconcilable
FROM sales_ledger e LEFT JOIN ledger_codes c ON c.ledger_code = e.ledger_code
GROUP BY 1, 2
