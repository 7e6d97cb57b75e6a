SELECT request_id, verdict,
       CASE WHEN verdict IN ('bad_size', 'bad_item', 'accepted') THEN item_count END AS item_count
FROM beacon_verdicts
