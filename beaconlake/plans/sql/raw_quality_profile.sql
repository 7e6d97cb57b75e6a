SELECT event_type, arrived_at::DATE AS arrival_date, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_rows,
       count(text) FILTER (CASE column_name
           WHEN 'occurred_at' THEN occurred_at IS NULL
           ELSE NOT regexp_full_match(text, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
       END) AS malformed_rows,
       count(*) FILTER (strlen(text) > 64) AS over_64_rows,
       max(strlen(text))::INTEGER AS max_bytes
FROM (SELECT *, unnest(['impression_id', 'click_id', 'ad_id', 'occurred_at']) AS column_name,
             unnest([impression_id, click_id, ad_id, occurred_text]) AS text
      FROM typed_events)
WHERE column_name <> 'click_id' OR event_type = 'clicks'
GROUP BY ALL
