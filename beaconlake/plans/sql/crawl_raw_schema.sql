SELECT 'raw_' || event_type AS table_name, column_name,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
       count(*) AS records, min(written_at) AS first_written_at
FROM (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(type)
                   WHEN type <> 'NULL' THEN 'number' END AS kind
    FROM (SELECT event_type, written_at, unnest(json_keys(record)) AS column_name,
                 unnest(json_type(record, '$.*')) AS type
          FROM file_records)
)
GROUP BY ALL
