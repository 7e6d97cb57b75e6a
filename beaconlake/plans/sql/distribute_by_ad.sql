SELECT ad_id, count(*) FILTER (event_type = 'impressions') AS impression_rows,
       count(*) FILTER (event_type = 'clicks') AS click_rows,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM typed_events
WHERE ad_id IS NOT NULL
GROUP BY ad_id
