SELECT table_name, year, month, count(*) AS row_count,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM (SELECT event_type AS table_name, year, month, occurred_at FROM typed_events
      UNION ALL SELECT 'advertising', 2019, 6, impression_at FROM advertising_pairs)
GROUP BY ALL
