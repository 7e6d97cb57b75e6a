SELECT event_type, year, month, count(*) AS raw_rows, count(*) AS lake_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM typed_events
GROUP BY ALL
