WITH p AS (
  SELECT settlement_id, feed, reference,
         CASE WHEN regexp_full_match(trim(reference), '[+-]?[0-9]+') THEN TRY_CAST(trim(reference) AS BIGINT) END AS parsed
  FROM settlement_results
),
r AS (
  SELECT p.*,
         CASE WHEN reference IS NULL OR trim(reference) = '' THEN 'missing'
              WHEN parsed IS NULL THEN 'not_integer'
              WHEN parsed NOT IN (SELECT log_id FROM payment_logs) THEN 'unknown_log' END AS reason
  FROM p
)
SELECT settlement_id, feed, reference,
       CASE WHEN reason IS NULL OR reason = 'unknown_log' THEN parsed END AS ref_log_id,
       reason, CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS valid
FROM r
