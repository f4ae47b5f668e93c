WITH g AS (
  SELECT * FROM {{recon_gateway_payments}}
  WHERE client_key IS NOT NULL
    AND created_at BETWEEN TIMESTAMP '2025-12-31 12:00:00' - INTERVAL 35 DAY AND TIMESTAMP '2025-12-31 12:00:00'
)
SELECT client_key, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM g
WHERE client_key NOT IN (SELECT client_key FROM {{recon_settlements}} WHERE client_key IS NOT NULL)
  AND client_key NOT IN (SELECT client_key FROM {{recon_ledger}} WHERE client_key IS NOT NULL)
GROUP BY client_key
