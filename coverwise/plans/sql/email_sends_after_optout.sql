SELECT trim(s.client_key) AS client_key, s.event_id, s.campaign_id, s.campaign_label, s.message_id,
       s.event_at AS sent_at,
       (SELECT min(o.event_at) FROM {{email_events_clean}} o
        WHERE o.event_type IN ('Unsubscribe', 'Spam Complaint') AND trim(o.client_key) = trim(s.client_key)) AS opted_out_at
FROM {{email_events_clean}} s
WHERE s.event_type = 'Email Sent' AND s.event_at > (
  SELECT min(o.event_at) FROM {{email_events_clean}} o
  WHERE o.event_type IN ('Unsubscribe', 'Spam Complaint') AND trim(o.client_key) = trim(s.client_key))
