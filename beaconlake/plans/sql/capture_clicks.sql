SELECT impression_id, click_id, ad_id, occurred_at,
       partition_0, partition_1, partition_2, partition_3
FROM landed_items
WHERE event_type = 'clicks'
