SELECT resource, metric_name, minute_at, breaches, average FROM alarm_grid WHERE in_alarm
