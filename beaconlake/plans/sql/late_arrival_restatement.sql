WITH at_midnight AS (
    SELECT i.ad_id, strftime(i.occurred_at, '%Y-%m-%d') AS day,
           count(*) - count(c.occurred_at) AS impressions, count(c.occurred_at) AS clicks
    FROM typed_impressions i
    LEFT JOIN typed_clicks c
      ON c.ad_id = i.ad_id AND c.impression_id = i.impression_id
     AND c.arrived_at < i.occurred_at::DATE + 1
    WHERE i.arrived_at < i.occurred_at::DATE + 1
    GROUP BY ALL
)
SELECT ad_id, day,
       coalesce(at_midnight.impressions, 0) AS first_impressions,
       coalesce(at_midnight.clicks, 0) AS first_clicks,
       pair_counts.impressions AS final_impressions, pair_counts.clicks AS final_clicks
FROM pair_counts LEFT JOIN at_midnight USING (ad_id, day)
WHERE first_impressions <> final_impressions OR first_clicks <> final_clicks
