SELECT ad_id, count(*) AS clicks, count(*) FILTER (seconds <= 60) AS within_minute,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds
FROM (
    SELECT c.ad_id, (epoch_us(c.occurred_at) - epoch_us(i.occurred_at)) / 1e6 AS seconds
    FROM typed_clicks c
    ASOF JOIN typed_impressions i
      ON c.ad_id = i.ad_id AND c.impression_id = i.impression_id AND c.occurred_at >= i.occurred_at
)
GROUP BY ad_id
