SELECT resource, metric_name, minute_at, CASE WHEN in_alarm THEN 'ALARM' ELSE 'OK' END AS state
FROM alarm_grid
WHERE in_alarm <> was_in_alarm
