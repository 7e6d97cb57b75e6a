SELECT event_type, date_trunc('hour', arrived_at) AS hour_at, count(*) AS row_count,
       count(*) FILTER (seconds < 0) AS early_rows, count(*) FILTER (seconds > 900) AS late_rows,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(occurred_at)) / 1e6 AS seconds FROM typed_events)
WHERE occurred_at IS NOT NULL
GROUP BY ALL
