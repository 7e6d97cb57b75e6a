WITH minutes AS (
    SELECT event_type, date_trunc('minute', arrived_at) AS arrived,
           date_trunc('minute', occurred_at) AS occurred
    FROM typed_events
)
SELECT event_type, minute_at,
       count(*) FILTER (live) AS live_count, count(*) FILTER (NOT live) AS batch_count,
       count(*) FILTER (live AND arrived <> occurred) AS moved_in,
       count(*) FILTER (NOT live AND arrived <> occurred) AS moved_out,
       count(*) FILTER (occurred IS NULL) AS untimed
FROM (SELECT *, arrived AS minute_at, true AS live FROM minutes
      UNION ALL
      SELECT *, occurred, false FROM minutes WHERE occurred IS NOT NULL)
GROUP BY ALL
