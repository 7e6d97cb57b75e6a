SELECT i.ad_id, i.impression_id, i.occurred_at AS impression_at, c.click_id,
       c.occurred_at AS click_at
FROM on_time_events i
LEFT JOIN (SELECT * FROM on_time_events WHERE event_type = 'clicks') c
  ON c.ad_id = i.ad_id AND c.impression_id = i.impression_id
 AND c.occurred_at BETWEEN i.occurred_at AND i.occurred_at + INTERVAL 30 MINUTE
WHERE i.event_type = 'impressions'
