SELECT event_type,
       CASE WHEN json_type(record, '$.impression_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.impression_id') END AS impression_id,
       CASE WHEN json_type(record, '$.click_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.click_id') END AS click_id,
       CASE WHEN json_type(record, '$.ad_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(record, '$.ad_id') END AS ad_id,
       CASE WHEN json_type(record, '$.occurred_at') = 'VARCHAR'
            THEN json_extract_string(record, '$.occurred_at') END AS occurred_at,
       list_sort([{name: member[1], value: member[2]}
                  FOR member IN list_zip(json_keys(record), json_extract_string(record, '$.*'))
                  IF member[1] NOT IN ('impression_id', 'click_id', 'ad_id', 'occurred_at')])
           AS other_members,
       path[5] AS partition_0, path[6] AS partition_1, path[7] AS partition_2,
       path[8] AS partition_3, object_key
FROM file_records
