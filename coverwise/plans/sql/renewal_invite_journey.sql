WITH invites AS (
  SELECT DISTINCT risk_key, renewal_seq, amendment_seq, client_key, effective_at,
         CASE WHEN transaction_type IN ('Renewal Invite (Lapsed)', 'Renewal Invited (Botched)')
                OR transaction_sub_type = 'Renewal Invite (Lapsed)' THEN 1 ELSE 0 END AS lapsed
  FROM policy_transactions WHERE contains(lower(transaction_type), 'renewal invite')
),
emails AS (
  SELECT CASE WHEN regexp_full_match(trim(client_key), '[+-]?[0-9]+') THEN TRY_CAST(trim(client_key) AS BIGINT) END AS client,
         CAST(date_delivered AS DATE) + CASE campaign_label WHEN 'R-40 Email' THEN 40 WHEN 'R-14 Email' THEN 14 ELSE 5 END AS due,
         campaign_label, date_delivered, date_first_opened, date_first_click, count_opened, count_clicks
  FROM {{email_engagement}} WHERE campaign_label IN ('R-40 Email', 'R-14 Email', 'R-5 Email', 'RP-5 Email')
)
SELECT i.*,
       count(campaign_label) FILTER (WHERE campaign_label = 'R-40 Email') AS emails_r40,
       min(date_delivered) FILTER (WHERE campaign_label = 'R-40 Email') AS delivered_r40,
       min(date_first_opened) FILTER (WHERE campaign_label = 'R-40 Email') AS opened_r40,
       min(date_first_click) FILTER (WHERE campaign_label = 'R-40 Email') AS clicked_r40,
       CAST(COALESCE(sum(count_opened) FILTER (WHERE campaign_label = 'R-40 Email'), 0) AS BIGINT) AS opens_r40,
       CAST(COALESCE(sum(count_clicks) FILTER (WHERE campaign_label = 'R-40 Email'), 0) AS BIGINT) AS clicks_r40,
       count(campaign_label) FILTER (WHERE campaign_label = 'R-14 Email') AS emails_r14,
       min(date_delivered) FILTER (WHERE campaign_label = 'R-14 Email') AS delivered_r14,
       min(date_first_opened) FILTER (WHERE campaign_label = 'R-14 Email') AS opened_r14,
       min(date_first_click) FILTER (WHERE campaign_label = 'R-14 Email') AS clicked_r14,
       CAST(COALESCE(sum(count_opened) FILTER (WHERE campaign_label = 'R-14 Email'), 0) AS BIGINT) AS opens_r14,
       CAST(COALESCE(sum(count_clicks) FILTER (WHERE campaign_label = 'R-14 Email'), 0) AS BIGINT) AS clicks_r14,
       count(campaign_label) FILTER (WHERE campaign_label = 'R-5 Email') AS emails_r5,
       min(date_delivered) FILTER (WHERE campaign_label = 'R-5 Email') AS delivered_r5,
       min(date_first_opened) FILTER (WHERE campaign_label = 'R-5 Email') AS opened_r5,
       min(date_first_click) FILTER (WHERE campaign_label = 'R-5 Email') AS clicked_r5,
       CAST(COALESCE(sum(count_opened) FILTER (WHERE campaign_label = 'R-5 Email'), 0) AS BIGINT) AS opens_r5,
       CAST(COALESCE(sum(count_clicks) FILTER (WHERE campaign_label = 'R-5 Email'), 0) AS BIGINT) AS clicks_r5,
       count(campaign_label) FILTER (WHERE campaign_label = 'RP-5 Email') AS emails_rp5,
       min(date_delivered) FILTER (WHERE campaign_label = 'RP-5 Email') AS delivered_rp5,
       min(date_first_opened) FILTER (WHERE campaign_label = 'RP-5 Email') AS opened_rp5,
       min(date_first_click) FILTER (WHERE campaign_label = 'RP-5 Email') AS clicked_rp5,
       CAST(COALESCE(sum(count_opened) FILTER (WHERE campaign_label = 'RP-5 Email'), 0) AS BIGINT) AS opens_rp5,
       CAST(COALESCE(sum(count_clicks) FILTER (WHERE campaign_label = 'RP-5 Email'), 0) AS BIGINT) AS clicks_rp5
FROM invites i LEFT JOIN emails e
  ON e.client = i.client_key AND date_diff('day', e.due, CAST(i.effective_at AS DATE)) BETWEEN -2 AND 1
GROUP BY ALL
