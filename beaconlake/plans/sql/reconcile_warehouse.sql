SELECT event_type, occurred_at::DATE AS event_date,
       count(*) FILTER (store = 'lake') AS lake_rows,
       count(*) FILTER (store = 'copy') AS copy_rows,
       count(*) FILTER (store = 'external') AS external_rows,
       count(*) FILTER (store = 'raw') AS raw_external_rows,
       lake_rows = copy_rows AND lake_rows = external_rows
           AND lake_rows = raw_external_rows AS agrees
FROM (SELECT 'lake' AS store, event_type, occurred_at FROM typed_events
      UNION ALL SELECT 'copy', event_type, occurred_at FROM copied_events
      UNION ALL SELECT 'external', event_type, occurred_at FROM external_events
      UNION ALL SELECT 'raw', event_type, occurred_at FROM external_raw_events)
WHERE occurred_at::DATE IN (SELECT run_day FROM run_days)
GROUP BY event_type, event_date
