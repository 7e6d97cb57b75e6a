SELECT 'raw_' || event_type AS table_name, path[5] AS partition_0, path[6] AS partition_1,
       path[7] AS partition_2, path[8] AS partition_3,
       count(DISTINCT object_key) AS files, count(record) AS records,
       count(*) FILTER (record IS NULL AND NOT regexp_full_match(line, '[ \t\r]*')) AS bad_lines,
       max(written_at) AS last_written_at
FROM file_lines
GROUP BY ALL
