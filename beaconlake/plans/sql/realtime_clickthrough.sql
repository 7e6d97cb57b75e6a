SELECT date_trunc('minute', arrived_at) AS minute_at,
       count(*) FILTER (event_type = 'impressions') AS impressions,
       count(*) FILTER (event_type = 'clicks') AS clicks,
       clicks / nullif(impressions, 0) AS clickthrough_rate
FROM raw_events
GROUP BY minute_at
