SELECT campaign_label, CAST(date_trunc('month', date_delivered) AS DATE) AS month,
       count(*) AS emails,
       count(*) FILTER (WHERE opened = 1) AS opened,
       count(*) FILTER (WHERE count_clicks > 0) AS clicked,
       CAST(count(*) FILTER (WHERE opened = 1) AS DOUBLE) / count(*) AS open_rate,
       CAST(count(*) FILTER (WHERE count_clicks > 0) AS DOUBLE) / count(*) AS click_rate
FROM {{email_engagement}}
WHERE date_delivered IS NOT NULL
  AND campaign_label IN ('R-40 Email', 'R-14 Email', 'R-5 Email', 'RP-5 Email')
GROUP BY ALL
