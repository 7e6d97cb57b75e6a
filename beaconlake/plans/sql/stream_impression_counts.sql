SELECT 'Warehouse/Advertising' AS namespace, 'Impressions' AS name,
       date_trunc('minute', arrived_at) AS "at", count(*)::DOUBLE AS value
FROM raw_impressions
GROUP BY ALL
