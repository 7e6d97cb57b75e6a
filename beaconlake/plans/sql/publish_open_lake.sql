WITH cells AS (
    SELECT event_type AS table_name, year, month,
           unnest(CASE event_type
               WHEN 'clicks' THEN ['impression_id', 'click_id', 'ad_id', 'occurred_at']
               ELSE ['impression_id', 'ad_id', 'occurred_at'] END) AS column_name,
           unnest([1, 2, 3, 4]) AS position,
           unnest(CASE event_type WHEN 'clicks' THEN [impression_id, click_id, ad_id]
                                  ELSE [impression_id, ad_id] END) AS id,
           unnest(CASE event_type WHEN 'clicks' THEN [NULL, NULL, NULL, occurred_at]
                                  ELSE [NULL, NULL, occurred_at] END) AS time
    FROM typed_events
    UNION ALL
    SELECT 'advertising', 2019, 6, unnest(['ad_id', 'impression_at', 'click_at']),
           unnest([1, 2, 3]), unnest([ad_id]), unnest([NULL, impression_at, click_at])
    FROM advertising_pairs
)
SELECT table_name, year, month, column_name, position,
       CASE WHEN column_name LIKE '%_id' THEN 'string' ELSE 'timestamp' END AS stored_type,
       count(*) AS row_count, count(*) - count(id) - count(time) AS null_rows,
       min(time) AS first_at, max(time) AS last_at
FROM cells
WHERE column_name IS NOT NULL
GROUP BY ALL
