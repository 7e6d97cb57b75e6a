SELECT panel_id, resource, coalesce(s.scope, '') AS scope,
       time_bucket(to_seconds(period_seconds), sampled_at, TIMESTAMP '1970-01-01') AS period_at,
       count(*) AS samples,
       CASE any_value(statistic)
           WHEN 'Sum' THEN sum(value) WHEN 'Average' THEN avg(value) WHEN 'Maximum' THEN max(value)
           ELSE quantile_cont(value, 0.95) END AS value
FROM dashboard_panels p JOIN service_metrics s USING (namespace, metric_name)
WHERE isfinite(s.value) AND (p.scope IS NULL OR p.scope = s.scope)
  AND statistic IN ('Sum', 'Average', 'Maximum', 'p95') AND period_seconds >= 1
GROUP BY ALL
