SELECT minute_at,
       count(*) FILTER (event_type = 'impressions') AS impressions,
       count(*) FILTER (event_type = 'clicks') AS clicks,
       clicks / nullif(impressions, 0) AS clickthrough_rate
FROM (SELECT date_trunc('minute', max(arrived_at)) - to_minutes(unnest(range(60))) AS minute_at
      FROM raw_events)
LEFT JOIN raw_events ON date_trunc('minute', arrived_at) = minute_at
WHERE minute_at IS NOT NULL
GROUP BY minute_at
