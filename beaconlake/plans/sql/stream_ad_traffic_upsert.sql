SELECT ad_id, strftime(occurred_at, '%Y-%m-%d') AS day,
       count(*) FILTER (event_type = 'impressions') AS impressions,
       count(*) FILTER (event_type = 'clicks') AS clicks, max(arrived_at) AS last_arrived_at
FROM typed_events
WHERE ad_id IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
