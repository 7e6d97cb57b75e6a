SELECT delivery_id, record_no, record_id, 'Ok' AS result, name IS NOT NULL AS published,
       namespace, name, "at", value
FROM metric_records LEFT JOIN decoded_metrics USING (delivery_id, record_no)
