SELECT run_day AS day,
       (SELECT count(*) FROM raw_impressions
        WHERE arrived_at::DATE = run_day) AS arrived_impressions,
       (SELECT count(*) FROM raw_clicks WHERE arrived_at::DATE = run_day) AS arrived_clicks,
       (SELECT count(*) FROM typed_impressions
        WHERE occurred_at::DATE = run_day) AS lake_impressions,
       (SELECT count(*) FROM typed_clicks WHERE occurred_at::DATE = run_day) AS lake_clicks,
       (SELECT coalesce(sum(clicks), 0)::BIGINT FROM dated_traffic
        WHERE on_date = run_day) AS served_clicks
FROM run_days
WHERE run_day IN (SELECT arrived_at::DATE FROM typed_events
                  UNION SELECT occurred_at::DATE FROM typed_events
                  UNION SELECT on_date FROM dated_traffic)
