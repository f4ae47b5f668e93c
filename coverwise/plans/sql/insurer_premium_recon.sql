WITH s AS (
  SELECT risk_key, renewal_seq, amendment_seq, sum(premium) AS premium
  FROM (SELECT DISTINCT risk_key, renewal_seq, amendment_seq, transaction_type, premium FROM policy_transactions
        WHERE transaction_type NOT ILIKE '%renewal invite%')
  GROUP BY ALL
),
r AS (
  SELECT risk_key, renewal_seq, amendment_seq, sum(premium) AS premium, count(*) AS lines,
         string_agg(DISTINCT upper(insurer), ',' ORDER BY upper(insurer)) AS insurers
  FROM (SELECT DISTINCT * FROM insurer_ledger)
  GROUP BY risk_key, renewal_seq, amendment_seq
)
SELECT COALESCE(s.risk_key, r.risk_key) AS risk_key, COALESCE(s.renewal_seq, r.renewal_seq) AS renewal_seq,
       COALESCE(s.amendment_seq, r.amendment_seq) AS amendment_seq,
       CASE WHEN r.lines IS NULL THEN 'sold_only' WHEN s.risk_key IS NULL THEN 'reported_only'
            WHEN s.premium = r.premium THEN 'matched' ELSE 'differs' END AS status,
       CAST(s.premium AS DECIMAL(18,2)) AS sold_premium, CAST(r.premium AS DECIMAL(18,2)) AS reported_premium,
       CAST(COALESCE(r.premium, 0) - COALESCE(s.premium, 0) AS DECIMAL(18,2)) AS difference,
       COALESCE(r.lines, 0) AS lines, r.insurers
FROM s FULL JOIN r ON s.risk_key = r.risk_key AND s.renewal_seq = r.renewal_seq AND s.amendment_seq = r.amendment_seq
