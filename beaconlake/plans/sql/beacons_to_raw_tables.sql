SELECT event_type, impression_id, click_id, ad_id, occurred_at,
       partition_0, partition_1, partition_2, partition_3, received_at AS arrived_at
FROM landed_items
