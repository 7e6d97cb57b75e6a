SELECT event_type, year, month, occurred_at::DATE AS event_date, count(*) AS row_count,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM typed_events
WHERE year IS NOT NULL AND month IS NOT NULL
  AND (year <> year(occurred_at) OR month <> month(occurred_at))
GROUP BY ALL
