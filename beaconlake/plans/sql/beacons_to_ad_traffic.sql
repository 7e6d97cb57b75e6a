SELECT i.ad_id, i.occurred_at[:10] AS day,
       count(*) - count(c.ad_id) AS impressions, count(c.ad_id) AS clicks
FROM landed_items i
LEFT JOIN (SELECT * FROM landed_items WHERE event_type = 'clicks') c
  ON c.ad_id = i.ad_id AND c.impression_id = i.impression_id
WHERE i.event_type = 'impressions'
GROUP BY ALL
HAVING impressions > 0 AND clicks > 0
