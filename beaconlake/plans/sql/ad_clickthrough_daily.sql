SELECT ad_id, strftime(occurred_at, '%Y-%m-%d') AS day,
       count(DISTINCT impression_id) + count(*) FILTER (impression_id IS NULL) AS impressions,
       count(DISTINCT impression_id) FILTER (is_clicked) AS clicks,
       clicks / impressions AS clickthrough_rate
FROM flagged_impressions
GROUP BY ad_id, day
