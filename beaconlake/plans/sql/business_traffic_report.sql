SELECT grain, date_trunc(grain, on_date)::DATE AS period_start,
       count(DISTINCT ad_id) AS active_ads,
       count(DISTINCT ad_id) FILTER (on_date = first_date) AS new_ads,
       sum(t.impressions)::BIGINT AS impressions, sum(t.clicks)::BIGINT AS clicks,
       sum(t.clicks) / nullif(sum(t.impressions + t.clicks), 0) AS clickthrough_rate
FROM (SELECT *, min(on_date) OVER (PARTITION BY ad_id) AS first_date,
             unnest(['day', 'week', 'month']) AS grain
      FROM dated_traffic) t
GROUP BY ALL
