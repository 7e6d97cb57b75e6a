WITH found AS (
    SELECT request_id, fault, r.ad_id, page_limit,
           coalesce(list({day: day, impressions: coalesce(impressions, 0),
                          clicks: coalesce(clicks, 0)} ORDER BY day) FILTER (day IS NOT NULL),
                    []) AS all_days
    FROM read_requests r
    LEFT JOIN ad_traffic t
      ON t.ad_id = r.ad_id AND day BETWEEN start_day::VARCHAR AND end_day::VARCHAR
     AND day > coalesce(after_day, '')
    GROUP BY ALL
),
paged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN NULL
                   WHEN page_limit > 0 THEN all_days[:least(page_limit, len(all_days))]
                   ELSE all_days END AS days
    FROM found
)
SELECT request_id, CASE WHEN fault IS NULL THEN 200 ELSE 400 END AS status,
       len(days)::INTEGER AS day_count, days,
       CASE WHEN len(days) = len(all_days) THEN ''
            WHEN fault IS NULL THEN
                to_base64(encode(to_json({ad_id: {S: ad_id}, day: {S: days[-1].day}})::VARCHAR))
       END AS next_page
FROM paged
