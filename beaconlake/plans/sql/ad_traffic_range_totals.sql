SELECT *, clicks / nullif(impressions + clicks, 0) AS clickthrough_rate
FROM (
    SELECT request_id, count(day) AS day_count,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM read_requests r
    LEFT JOIN ad_traffic t
      ON t.ad_id = r.ad_id AND day BETWEEN start_day::VARCHAR AND end_day::VARCHAR
    WHERE coalesce(fault, '') NOT IN ('ad_id', 'start', 'end')
    GROUP BY request_id
)
