SELECT request_id, item_no, error_code IS NOT NULL AS failed, error_code,
       error_code || CASE error_code
           WHEN 'occurred_at' THEN ' is not a time written yyyy-MM-dd HH:mm:ss[.SSS]'
           ELSE ' is not a UUID' END AS error_message,
       (count(error_code) OVER (PARTITION BY request_id))::INTEGER AS failed_count
FROM accepted_items
