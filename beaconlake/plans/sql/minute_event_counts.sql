SELECT 'Warehouse/Advertising' AS namespace,
       CASE event_type WHEN 'impressions' THEN 'Impressions' ELSE 'Clicks' END AS name,
       date_trunc('minute', occurred_at) AS "at", count(*)::DOUBLE AS value
FROM typed_events
WHERE occurred_at IS NOT NULL
GROUP BY ALL
