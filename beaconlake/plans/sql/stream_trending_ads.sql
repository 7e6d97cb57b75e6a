SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, ad_id))::INTEGER
           AS place,
       ad_id, count(*) AS clicks
FROM (SELECT ad_id, time_bucket(INTERVAL 15 MINUTE, arrived_at)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM raw_clicks WHERE ad_id IS NOT NULL)
GROUP BY window_start, ad_id
QUALIFY place <= 5
