WITH latest AS (
  SELECT event_id, message_id, client_key, campaign_label, event_at,
         max(event_at) OVER (PARTITION BY event_id, message_id, client_key, campaign_label) AS latest_at
  FROM {{email_sends}}
)
SELECT event_id, client_key, campaign_id, campaign_label, message_id, event_type, event_at,
       CAST(NULL AS BIGINT) AS sends_on_day
FROM {{email_events_clean}}
WHERE campaign_label IN ('R-40 Email', 'R-14 Email', 'R-5 Email', 'RP-5 Email') AND event_type <> 'Email Sent'
UNION ALL
SELECT l.event_id, d.client_key, d.campaign_id, d.campaign_label, d.message_id, d.event_type,
       l.latest_at AS event_at, d.sends_on_day
FROM {{email_daily_sends}} d
LEFT JOIN latest l ON l.client_key = d.client_key AND l.message_id = d.message_id
                  AND l.campaign_label = d.campaign_label AND CAST(l.event_at AS DATE) = d.send_date
WHERE d.campaign_label IN ('R-40 Email', 'R-14 Email', 'R-5 Email', 'RP-5 Email')
