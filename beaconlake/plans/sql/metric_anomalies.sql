WITH peaks AS (
    SELECT namespace, metric_name, resource, scope, minute_at, max(value) AS peak
    FROM finite_samples GROUP BY ALL
),
centred AS (
    SELECT *, median(peak) OVER (PARTITION BY namespace, metric_name, resource, scope) AS baseline
    FROM peaks
)
SELECT *, (peak - baseline) / nullif(1.4826 * median(abs(peak - baseline)) OVER series, 0) AS score
FROM centred
WINDOW series AS (PARTITION BY namespace, metric_name, resource, scope)
QUALIFY count(*) OVER series >= 10 AND abs(score) > 3.5
