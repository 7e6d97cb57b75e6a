SELECT event_type,
       CASE WHEN json_type(record, '$.impression_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.impression_id') END AS impression_id,
       CASE WHEN json_type(record, '$.click_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                 AND event_type = 'clicks'
            THEN json_extract_string(record, '$.click_id') END AS click_id,
       CASE WHEN json_type(record, '$.ad_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.ad_id') END AS ad_id,
       try_cast(regexp_extract(json_extract_string(record, '$.occurred_at'),
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?$')
                AS TIMESTAMP) AS occurred_at,
       path[5]::INTEGER AS year, path[6]::INTEGER AS month
FROM file_records
