WITH q AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, CASE WHEN media_code = 224 AND quote_operator = 'INET' THEN 'Aggregator'
            WHEN quote_operator = 'INET' THEN 'Internet'
            WHEN quote_operator IS NOT NULL THEN 'Call Centre' END AS quote_channel, quote_key, accepted_at
  FROM quote_records
)
SELECT month, quote_channel, count(DISTINCT quote_key) AS quotes,
       count(DISTINCT CASE WHEN accepted_at IS NOT NULL THEN quote_key END) AS sold,
       CAST(count(DISTINCT CASE WHEN accepted_at IS NOT NULL THEN quote_key END) AS DOUBLE)
         / count(DISTINCT quote_key) AS conversion
FROM q
GROUP BY month, quote_channel
