SELECT id, count(*) AS extracts, count(DISTINCT status) AS statuses,
       arg_min(status, (extracted_at, status)) AS first_status,
       arg_max(status, (extracted_at, status)) AS last_status,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM gateway_transactions
GROUP BY id
HAVING count(DISTINCT status) > 1
