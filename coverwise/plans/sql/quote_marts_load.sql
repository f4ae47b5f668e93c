WITH first_run AS (
  SELECT * FROM {{quote_channels}} WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT * FROM first_run
UNION ALL
SELECT * FROM {{quote_channels}}
WHERE loaded_at > (SELECT max(loaded_at) FROM first_run)
   OR (SELECT count(*) FROM first_run) = 0
