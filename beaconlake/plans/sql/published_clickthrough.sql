SELECT date_trunc('minute', "at") AS minute_at,
       sum(value) FILTER (name = 'Impressions') AS impressions,
       sum(value) FILTER (name = 'Clicks') AS clicks,
       coalesce(clicks, 0) / nullif(impressions, 0) AS clickthrough_rate
FROM decoded_metrics
WHERE namespace = 'Warehouse/Advertising' AND name IN ('Impressions', 'Clicks')
GROUP BY minute_at
