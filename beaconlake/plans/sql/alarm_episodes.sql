WITH changes AS (
    SELECT resource, metric_name, in_alarm, minute_at AS started_at,
           lead(minute_at) OVER (PARTITION BY resource, metric_name ORDER BY minute_at) AS ended_at
    FROM alarm_grid
    WHERE in_alarm <> was_in_alarm
)
SELECT resource, metric_name, started_at, ended_at,
       date_diff('minute', started_at, ended_at)::INTEGER AS minutes, max(average) AS peak_average
FROM changes JOIN delivery_minutes USING (resource, metric_name)
WHERE in_alarm AND minute_at >= started_at - INTERVAL 4 MINUTE AND minute_at < ended_at
GROUP BY ALL
