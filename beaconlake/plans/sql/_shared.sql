-- Tables derived from the inputs, for the statements beside this file to select from.
WITH

-- Events, and the pairs and daily counts that matching them gives.
raw_events AS (
    SELECT 'impressions' AS event_type, * FROM raw_impressions
    UNION ALL BY NAME
    SELECT 'clicks' AS event_type, * FROM raw_clicks
),
typed_events AS (
    SELECT event_type, impression_id, click_id, ad_id, arrived_at,
           e.occurred_at AS occurred_text,
           CASE WHEN regexp_full_match(e.occurred_at,
                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
                THEN try_cast(e.occurred_at AS TIMESTAMP) END AS occurred_at,
           try_cast(regexp_extract(partition_0, '^\d{1,4}$') AS INTEGER) AS year,
           try_cast(regexp_extract(partition_1, '^\d{1,4}$') AS INTEGER) AS month,
           [try_cast(regexp_extract(partition_0, '^\d+$') AS BIGINT),
            try_cast(regexp_extract(partition_1, '^\d+$') AS BIGINT)] AS filed_month,
           try_cast(regexp_extract(partition_2, '^\d+$') AS INTEGER) AS filed_day,
           CASE WHEN impression_id IS NOT NULL AND ad_id IS NOT NULL
                     AND (click_id IS NOT NULL OR event_type = 'impressions')
                THEN greatest(strlen(impression_id), strlen(click_id), strlen(ad_id))
           END AS id_bytes
    FROM raw_events e
),
typed_impressions AS (SELECT * FROM typed_events WHERE event_type = 'impressions'),
typed_clicks AS (SELECT * FROM typed_events WHERE event_type = 'clicks'),
on_time_events AS (
    SELECT * FROM typed_events
    WHERE arrived_at BETWEEN occurred_at - INTERVAL 5 MINUTE AND occurred_at + INTERVAL 1 HOUR
),
flagged_impressions AS (
    SELECT *, EXISTS (SELECT 1 FROM raw_clicks c
                      WHERE c.ad_id = i.ad_id AND c.impression_id = i.impression_id) AS is_clicked
    FROM typed_impressions i
    WHERE ad_id IS NOT NULL AND occurred_at IS NOT NULL
),
advertising_pairs AS (
    SELECT i.ad_id, i.occurred_at AS impression_at, c.occurred_at AS click_at
    FROM typed_impressions i
    LEFT JOIN typed_clicks c ON c.ad_id = i.ad_id AND c.impression_id = i.impression_id
),
pair_counts AS (
    SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day,
           count(*) - count(click_at) AS impressions, count(click_at) AS clicks
    FROM advertising_pairs
    WHERE ad_id IS NOT NULL AND impression_at IS NOT NULL
    GROUP BY ALL
),
fresh_traffic AS (SELECT * FROM pair_counts WHERE impressions > 0 AND clicks > 0),

-- What the daily runs of each load path bring to the warehouse.
run_days AS (SELECT DATE '2019-05-27' + n::INTEGER AS run_day FROM range(14) days(n)),
copied_events AS (
    SELECT * FROM typed_events JOIN run_days ON occurred_at::DATE = run_day
    WHERE filed_month = [year(run_day), month(run_day)] AND id_bytes <= 64
),
external_events AS (
    SELECT * FROM typed_events JOIN run_days ON occurred_at BETWEEN run_day AND run_day + 1
    WHERE filed_month = [year(run_day), month(run_day)] AND id_bytes <= 255
),
external_raw_events AS (
    SELECT * FROM typed_events
    JOIN run_days ON filed_month = [year(run_day), month(run_day)] AND filed_day = day(run_day)
    WHERE occurred_text BETWEEN run_day::VARCHAR AND (run_day + 1)::VARCHAR
      AND id_bytes <= 255 AND occurred_at IS NOT NULL
),
copied_pairs AS (
    SELECT * FROM advertising_pairs JOIN run_days ON impression_at::DATE = run_day
    WHERE strlen(ad_id) <= 64
),
external_pairs AS (
    SELECT * FROM advertising_pairs JOIN run_days ON impression_at BETWEEN run_day AND run_day + 1
    WHERE strlen(ad_id) <= 255
),
warehouse_rows AS (
    SELECT path || event_type AS table_name, run_day, impression_id, click_id, ad_id, occurred_at,
           NULL::TIMESTAMP AS click_at
    FROM (SELECT 'copy_' AS path, * FROM copied_events
          UNION ALL SELECT 'external_', * FROM external_events
          UNION ALL SELECT 'external_raw_', * FROM external_raw_events)
    UNION ALL
    SELECT path || 'advertising', run_day, NULL, NULL, ad_id, impression_at, click_at
    FROM (SELECT 'copy_' AS path, * FROM copied_pairs
          UNION ALL SELECT 'external_', * FROM external_pairs)
),

-- Stored traffic, and customers' requests for it.
dated_traffic AS (
    SELECT ad_id, day, try_cast(day AS DATE) AS on_date,
           coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks
    FROM ad_traffic
    WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
),
read_requests AS (
    SELECT request_id, page_param, limit_param,
           CASE WHEN regexp_full_match(lower(r.ad_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN lower(r.ad_id) END AS ad_id,
           CASE WHEN start_param IS NULL THEN requested_at::DATE
                ELSE try_cast(regexp_extract(start_param, '^\d{4}-\d\d-\d\d$') AS DATE)
           END AS start_day,
           CASE WHEN end_param IS NULL THEN requested_at::DATE
                ELSE try_cast(regexp_extract(end_param, '^\d{4}-\d\d-\d\d$') AS DATE)
           END AS end_day,
           try_cast(try(decode(from_base64(page_param))) AS JSON) AS token,
           CASE WHEN json_type(token, '$.day.S') = 'VARCHAR'
                THEN json_extract_string(token, '$.day.S') END AS after_day,
           try_cast(regexp_extract(limit_param, '^[+-]?\d+$') AS BIGINT) AS page_limit,
           CASE WHEN NOT regexp_full_match(lower(r.ad_id),
                                           '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'ad_id'
                WHEN start_day IS NULL THEN 'start'
                WHEN end_day IS NULL THEN 'end'
                WHEN page_param IS NOT NULL AND after_day IS NULL THEN 'page'
                WHEN limit_param IS NOT NULL AND page_limit IS NULL THEN 'limit'
           END AS fault
    FROM traffic_requests r
),

-- Beacon requests, from the body down to the items that land.
beacon_bodies AS (
    SELECT *,
           CASE WHEN resource IN ('/impressions', '/clicks') THEN resource[2:] END AS event_type,
           try_cast(body AS JSON) AS document,
           CASE WHEN json_type(document, '$.' || event_type) = 'ARRAY'
                THEN json_extract(json_extract(document, '$.' || event_type), '$[*]')
           END AS elements
    FROM beacon_requests
),
beacon_items AS (
    SELECT request_id, received_at, event_type, item_no,
           CASE WHEN json_type(item, '$.impression_id') = 'VARCHAR'
                THEN json_extract_string(item, '$.impression_id') END AS impression_id,
           CASE WHEN json_type(item, '$.click_id') = 'VARCHAR'
                THEN json_extract_string(item, '$.click_id') END AS click_id,
           CASE WHEN json_type(item, '$.ad_id') = 'VARCHAR'
                THEN json_extract_string(item, '$.ad_id') END AS ad_id,
           CASE WHEN json_type(item, '$.occurred_at') = 'VARCHAR'
                THEN json_extract_string(item, '$.occurred_at') END AS occurred_at,
           coalesce(
               list_distinct(json_type(item, '$.*')) = ['VARCHAR']
               AND (list_sort(json_keys(item)) = ['ad_id', 'impression_id', 'occurred_at']
                    OR list_sort(json_keys(item)) = CASE event_type
                        WHEN 'impressions' THEN ['ad_id', 'occurred_at']
                        ELSE ['ad_id', 'click_id', 'impression_id', 'occurred_at'] END),
               false) AS fits_schema
    FROM (SELECT *, unnest(elements) AS item,
                 (generate_subscripts(elements, 1) - 1)::INTEGER AS item_no
          FROM beacon_bodies)
),
beacon_verdicts AS (
    SELECT request_id, len(elements)::INTEGER AS item_count,
           CASE WHEN event_type IS NULL THEN 'unknown_resource'
                WHEN document IS NULL THEN 'not_json'
                WHEN elements IS NULL OR len(json_keys(document)) <> 1 THEN 'bad_envelope'
                WHEN len(elements) NOT BETWEEN 1 AND 500 THEN 'bad_size'
                WHEN request_id IN (SELECT request_id FROM beacon_items WHERE NOT fits_schema)
                    THEN 'bad_item'
                ELSE 'accepted'
           END AS verdict
    FROM beacon_bodies
),
accepted_items AS (
    SELECT *,
           '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}' AS id_pattern,
           CASE WHEN NOT regexp_full_match(impression_id, id_pattern) THEN 'impression_id'
                WHEN NOT regexp_full_match(click_id, id_pattern) THEN 'click_id'
                WHEN NOT regexp_full_match(ad_id, id_pattern) THEN 'ad_id'
                WHEN try_cast(occurred_at AS TIMESTAMP) IS NULL
                     OR NOT regexp_full_match(occurred_at,
                         '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
                    THEN 'occurred_at'
           END AS error_code
    FROM beacon_items
    WHERE request_id IN (SELECT request_id FROM beacon_verdicts WHERE verdict = 'accepted')
),
landed_items AS (
    SELECT *,
           strftime(received_at, '%Y') AS partition_0, strftime(received_at, '%m') AS partition_1,
           strftime(received_at, '%d') AS partition_2, strftime(received_at, '%H') AS partition_3
    FROM accepted_items WHERE error_code IS NULL
),

-- Raw files, their lines and the records among those.
event_files AS (
    SELECT *, string_split(object_key, '/') AS path, path[4] AS event_type
    FROM raw_files
    WHERE regexp_full_match(object_key, 'data/raw/ad/(impressions|clicks)/\d{4}(/\d\d){3}/[^/]+')
),
file_lines AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS record
    FROM (SELECT * EXCLUDE (content), unnest(string_split(coalesce(content, ''), chr(10))) AS line
          FROM event_files)
),
file_records AS (SELECT * FROM file_lines WHERE record IS NOT NULL),

-- Counter records, metric samples and the alarm state of each minute.
decoded_metrics AS (
    SELECT delivery_id, record_no,
           json_extract_string(document, '$.namespace') AS namespace,
           json_extract_string(document, '$.name') AS name,
           try_cast(json_extract_string(document, '$.at') AS TIMESTAMP) AS "at",
           try_cast(json_extract_string(document, '$.value') AS DOUBLE) AS value
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM metric_records)
    WHERE json_type(document, '$.namespace') = 'VARCHAR'
      AND json_type(document, '$.name') = 'VARCHAR'
      AND json_type(document, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND regexp_full_match(json_extract_string(document, '$.at'),
                            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
      AND "at" IS NOT NULL
),
finite_samples AS (
    SELECT * REPLACE (coalesce(scope, '') AS scope), date_trunc('minute', sampled_at) AS minute_at
    FROM service_metrics WHERE isfinite(value)
),
delivery_minutes AS (
    SELECT resource, metric_name, minute_at, avg(value) AS average,
           avg(value) > any_value(threshold) AS breach
    FROM finite_samples
    JOIN (VALUES ('IncomingRecords', 4000), ('PutRecordBatch.Requests', 1600),
                 ('IncomingBytes', 4194304)) limits(metric_name, threshold) USING (metric_name)
    WHERE namespace = 'Delivery'
    GROUP BY ALL
),
alarm_grid AS (
    SELECT *, breaches >= 3 AS in_alarm,
           lag(breaches >= 3, 1, false)
               OVER (PARTITION BY resource, metric_name ORDER BY minute_at) AS was_in_alarm
    FROM (
        SELECT *, (count(*) FILTER (breach) OVER (
                       PARTITION BY resource, metric_name ORDER BY minute_at
                       RANGE INTERVAL 4 MINUTE PRECEDING))::INTEGER AS breaches
        FROM (SELECT DISTINCT resource, metric_name,
                     minute_at + to_minutes(unnest(range(6))) AS minute_at
              FROM delivery_minutes)
        LEFT JOIN delivery_minutes USING (resource, metric_name, minute_at)
    )
)
