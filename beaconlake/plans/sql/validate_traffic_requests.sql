WITH judged AS (
    SELECT *, coalesce(fault, CASE WHEN page_limit NOT BETWEEN 1 AND 100 THEN 'limit' END) AS error
    FROM read_requests
)
SELECT request_id, error, ad_id, start_day, end_day, after_day,
       try_cast(coalesce(page_limit, 100) AS INTEGER) AS page_limit
FROM judged WHERE error IS NULL
UNION ALL BY NAME
SELECT request_id, error FROM judged WHERE error IS NOT NULL
