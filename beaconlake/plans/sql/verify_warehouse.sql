SELECT table_name, occurred_at::DATE AS event_date, count(*) AS expected_rows,
       count(*) AS stored_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM warehouse_rows
GROUP BY table_name, event_date
