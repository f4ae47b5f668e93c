WITH tagged AS (
  SELECT 'lapsed_botched' AS rule, * FROM {{lapsed_botched}}
  UNION ALL
  SELECT 'lapsed_botched_corrections' AS rule, * FROM {{lapsed_botched_corrections}}
  UNION ALL
  SELECT 'lapsed_genuine' AS rule, * FROM {{lapsed_genuine}}
  UNION ALL
  SELECT 'lapsed_next_amendment' AS rule, * FROM {{lapsed_next_amendment}}
  UNION ALL
  SELECT 'lapsed_next_corrections' AS rule, * FROM {{lapsed_next_corrections}}
  UNION ALL
  SELECT 'lapsed_corrections' AS rule, * FROM {{lapsed_corrections}}
)
SELECT insurer, rule, count(*) AS rows, count(DISTINCT row_hash) AS lines,
       CAST(sum(paid_amount) AS DECIMAL(18,2)) AS paid, CAST(sum(premium) AS DECIMAL(18,2)) AS premium
FROM tagged
GROUP BY insurer, rule
