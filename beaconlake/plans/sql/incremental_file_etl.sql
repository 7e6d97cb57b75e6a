SELECT run_no, event_type,
       count(*) FILTER (loaded_in = run_no) AS records_added,
       count(*) FILTER (loaded_in <= run_no) AS lake_rows
FROM (SELECT event_type, unnest([1, 2, 3]) AS run_no
      FROM (VALUES ('impressions'), ('clicks')) kinds(event_type))
LEFT JOIN (SELECT event_type,
                  CASE WHEN written_at < DATE '2019-06-03' THEN 1 ELSE 2 END AS loaded_in
           FROM file_records) USING (event_type)
GROUP BY ALL
