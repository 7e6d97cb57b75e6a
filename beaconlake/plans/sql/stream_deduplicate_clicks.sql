SELECT click_id, impression_id, ad_id, occurred_at
FROM on_time_events
WHERE event_type = 'clicks'
QUALIFY click_id IS NULL
     OR row_number() OVER (PARTITION BY click_id, impression_id, ad_id, occurred_at) = 1
