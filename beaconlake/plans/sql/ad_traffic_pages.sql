SELECT ad_id, page_no, count(*)::INTEGER AS day_count,
       list({day: day, impressions: coalesce(impressions, 0), clicks: coalesce(clicks, 0)}
            ORDER BY day) AS days,
       CASE WHEN max(day) = any_value(final_day) THEN ''
            ELSE to_base64(encode(to_json({ad_id: {S: ad_id}, day: {S: max(day)}})::VARCHAR))
       END AS next_page
FROM (
    SELECT *, max(day) OVER (PARTITION BY ad_id) AS final_day,
           ((row_number() OVER (PARTITION BY ad_id ORDER BY day) + 99) // 100)::INTEGER AS page_no
    FROM ad_traffic
)
GROUP BY ad_id, page_no
