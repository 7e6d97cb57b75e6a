SELECT impression_id, ad_id, occurred_at
FROM external_raw_events
WHERE event_type = 'impressions'
