WITH sold AS (
  SELECT q.*, CASE WHEN quote_operator = 'INET' AND media_code = 224 THEN 'Aggregator' WHEN quote_operator = 'INET' THEN 'Internet'
                   WHEN quote_operator IS NOT NULL THEN 'Call Centre' END AS channel
  FROM quote_records q WHERE risk_key IS NOT NULL AND accepted_at IS NOT NULL
),
acquired AS (
  SELECT risk_key, CAST(date_trunc('month', accepted_at) AS DATE) AS month, channel FROM sold
  QUALIFY row_number() OVER (PARTITION BY risk_key ORDER BY accepted_at, quote_key NULLS LAST, channel NULLS LAST) = 1
),
business AS (
  SELECT DISTINCT risk_key, renewal_seq, amendment_seq, transaction_type, premium FROM policy_transactions
  WHERE NOT COALESCE(contains(lower(transaction_type), 'renewal invite'), false)
)
SELECT a.month, a.channel AS quote_channel, b.renewal_seq,
       any_value((SELECT count(*) FROM acquired x WHERE x.month = a.month AND x.channel IS NOT DISTINCT FROM a.channel)) AS acquired,
       count(DISTINCT a.risk_key) AS retained, CAST(sum(b.premium) AS DECIMAL(18, 2)) AS premium,
       count(DISTINCT a.risk_key)
         / any_value((SELECT count(*) FROM acquired x WHERE x.month = a.month AND x.channel IS NOT DISTINCT FROM a.channel)) AS retention
FROM acquired a JOIN business b USING (risk_key)
GROUP BY a.month, a.channel, b.renewal_seq
