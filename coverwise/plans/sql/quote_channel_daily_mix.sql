SELECT CAST(loaded_at AS DATE) AS load_date, quote_channel, last_touch_channel, sale_channel,
       count(*) AS quotes, count(DISTINCT quote_key) AS distinct_quotes
FROM {{quote_channels}}
GROUP BY ALL
