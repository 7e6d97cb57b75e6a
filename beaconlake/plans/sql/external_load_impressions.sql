SELECT impression_id, ad_id, occurred_at
FROM external_events
WHERE event_type = 'impressions'
