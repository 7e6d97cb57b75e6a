SELECT 'Warehouse/Advertising' AS namespace, 'Clicks' AS name,
       date_trunc('minute', arrived_at) AS "at", count(*)::DOUBLE AS value
FROM raw_clicks
GROUP BY ALL
