SELECT request_id, CASE WHEN response IS NULL THEN 400 ELSE 200 END AS status, response
FROM beacon_requests
LEFT JOIN (
    SELECT request_id, '{"records":[' || string_agg(
               coalesce('{"failed":true,"error_code":"' || error_code
                        || '","error_message":"malformed"}', '{"failed":false}'),
               ',' ORDER BY item_no) || ']}' AS response
    FROM accepted_items GROUP BY request_id
) USING (request_id)
WHERE resource IN ('/impressions', '/clicks')
