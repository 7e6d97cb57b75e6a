SELECT *, date_diff('minute', gap_start, gap_end) AS minutes
FROM (
    SELECT namespace, metric_name, resource, coalesce(scope, '') AS scope,
           lag(date_trunc('minute', sampled_at) + INTERVAL 1 MINUTE) OVER (
               PARTITION BY namespace, metric_name, resource, coalesce(scope, '')
               ORDER BY sampled_at) AS gap_start,
           date_trunc('minute', sampled_at) AS gap_end
    FROM service_metrics
)
WHERE minutes >= 5
