SELECT date_trunc('minute', "at") AS minute_at,
       sum(value) FILTER (name = 'Impressions') AS impressions,
       sum(value) FILTER (name = 'Clicks') AS clicks,
       coalesce(clicks, 0) / nullif(impressions, 0) AS clickthrough_rate
FROM (SELECT name, "at", value FROM decoded_metrics WHERE namespace = 'Warehouse/Advertising'
      UNION ALL SELECT 'Impressions', arrived_at, 1 FROM raw_impressions
      UNION ALL SELECT 'Clicks', arrived_at, 1 FROM raw_clicks)
WHERE name IN ('Impressions', 'Clicks')
GROUP BY minute_at
