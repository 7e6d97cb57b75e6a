SELECT event_date,
       (row_number() OVER (PARTITION BY event_date
                           ORDER BY clicked DESC, impressions, ad_id))::INTEGER AS place,
       ad_id, impressions, clicked,
       clicked / sum(clicked) OVER (PARTITION BY event_date) AS click_share
FROM (SELECT occurred_at::DATE AS event_date, ad_id, count(*) AS impressions,
             count(*) FILTER (is_clicked) AS clicked
      FROM flagged_impressions GROUP BY ALL)
WHERE clicked > 0
QUALIFY place <= 10
