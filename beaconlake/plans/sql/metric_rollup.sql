SELECT namespace, metric_name, resource, scope, sampled_at::DATE AS sample_date,
       count(*) AS samples, sum(value) AS total, avg(value) AS average, max(value) AS maximum,
       quantile_cont(value, 0.95) AS p95
FROM finite_samples
GROUP BY ALL
