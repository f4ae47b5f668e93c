WITH lines AS (
  SELECT settlement_id AS id, CAST(transaction_at AS DATE) AS day, TRY_CAST(trim(reference) AS BIGINT) AS ref,
         CASE WHEN refund = 1 THEN -amount ELSE amount END AS amount
  FROM settlement_results
  WHERE (feed = 'snapshot' OR (feed = 'today' AND settlement_id NOT IN
          (SELECT settlement_id FROM settlement_results WHERE feed = 'snapshot')))
    AND regexp_full_match(trim(reference), '[+-]?[0-9]+') AND TRY_CAST(trim(reference) AS BIGINT) IS NOT NULL
),
logs AS (
  SELECT log_id, risk_key, quote_key FROM payment_logs
  WHERE feed = 'snapshot' OR (feed = 'today' AND log_id NOT IN (SELECT log_id FROM payment_logs WHERE feed = 'snapshot'))
),
quote AS (
  SELECT quote_key, client_key FROM quote_records
  QUALIFY row_number() OVER (PARTITION BY quote_key
      ORDER BY loaded_at DESC NULLS LAST, risk_key DESC NULLS LAST, client_key DESC NULLS LAST) = 1
),
s AS (
  SELECT lines.id, COALESCE(r.client_key, q.client_key) AS client_key, day, amount
  FROM lines LEFT JOIN logs l ON l.log_id = ref
  LEFT JOIN risks r ON r.risk_key = l.risk_key
  LEFT JOIN quote q ON q.quote_key = l.quote_key
),
e AS (
  SELECT e.entry_id AS id, ph.client_key, CAST(e.entry_at AS DATE) AS day,
         CASE WHEN c.is_refund = 1 OR c.is_contra = 1 THEN -e.amount ELSE e.amount END AS amount
  FROM sales_ledger e
  JOIN ledger_codes c ON c.ledger_code = e.ledger_code AND c.reconcilable = 1
  LEFT JOIN policyholders ph ON ph.client_key = e.client_key
),
sn AS (SELECT *, row_number() OVER (PARTITION BY client_key, day, amount ORDER BY id) AS n FROM s),
en AS (SELECT *, row_number() OVER (PARTITION BY client_key, day, amount ORDER BY id) AS n FROM e)
SELECT CASE WHEN en.id IS NULL THEN 'settlement_only' WHEN sn.id IS NULL THEN 'ledger_only' ELSE 'matched' END AS status,
       sn.id AS settlement_id, en.id AS entry_id,
       COALESCE(sn.client_key, en.client_key) AS client_key,
       COALESCE(sn.day, en.day) AS day,
       CAST(COALESCE(sn.amount, en.amount) AS DECIMAL(18,2)) AS amount
FROM sn FULL JOIN en ON sn.client_key = en.client_key AND sn.day = en.day AND sn.amount = en.amount AND sn.n = en.n
