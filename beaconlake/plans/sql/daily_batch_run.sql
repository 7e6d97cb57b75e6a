SELECT 'advertising' AS target, count(*) AS rows_written FROM advertising_pairs
UNION ALL
SELECT 'ad_traffic', count(*) FROM fresh_traffic WHERE day = '2019-06-06'
UNION ALL
SELECT 'copy_impressions', count(*) FROM copied_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'impressions'
UNION ALL
SELECT 'copy_clicks', count(*) FROM copied_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'clicks'
UNION ALL
SELECT 'copy_advertising', count(*) FROM copied_pairs WHERE run_day = DATE '2019-06-06'
UNION ALL
SELECT 'external_impressions', count(*) FROM external_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'impressions'
UNION ALL
SELECT 'external_clicks', count(*) FROM external_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'clicks'
UNION ALL
SELECT 'external_advertising', count(*) FROM external_pairs WHERE run_day = DATE '2019-06-06'
UNION ALL
SELECT 'external_raw_impressions', count(*) FROM external_raw_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'impressions'
UNION ALL
SELECT 'external_raw_clicks', count(*) FROM external_raw_events
WHERE run_day = DATE '2019-06-06' AND event_type = 'clicks'
