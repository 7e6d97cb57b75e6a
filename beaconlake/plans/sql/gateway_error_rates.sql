SELECT resource, date_trunc('hour', sampled_at) AS hour_at,
       coalesce(sum(value) FILTER (metric_name = 'Count'), 0) AS requests,
       coalesce(sum(value) FILTER (metric_name = '4XXError'), 0) AS client_errors,
       coalesce(sum(value) FILTER (metric_name = '5XXError'), 0) AS server_errors,
       (client_errors + server_errors) / nullif(requests, 0) AS error_rate,
       quantile_cont(value, 0.95) FILTER (metric_name = 'Latency') AS latency_p95
FROM finite_samples
WHERE namespace = 'Gateway' AND scope = 'Prod'
  AND metric_name IN ('Count', '4XXError', '5XXError', 'Latency')
GROUP BY resource, hour_at
