SELECT request_id, item_no, event_type, impression_id, click_id, ad_id, occurred_at
FROM beacon_items
