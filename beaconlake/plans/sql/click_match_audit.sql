SELECT ad_id, outcome, count(*) AS click_rows
FROM (
    SELECT ad_id, CASE
        WHEN impression_id IS NULL OR occurred_at IS NULL THEN 'incomplete'
        WHEN EXISTS (SELECT 1 FROM typed_impressions i
                     WHERE i.impression_id = c.impression_id AND i.ad_id = c.ad_id
                       AND i.occurred_at <= c.occurred_at) THEN 'matched'
        WHEN EXISTS (SELECT 1 FROM raw_impressions i
                     WHERE i.impression_id = c.impression_id AND i.ad_id = c.ad_id)
            THEN 'no_earlier_impression'
        WHEN EXISTS (SELECT 1 FROM raw_impressions i WHERE i.impression_id = c.impression_id)
            THEN 'other_ad'
        ELSE 'orphan' END AS outcome
    FROM typed_clicks c
    WHERE ad_id IS NOT NULL
)
GROUP BY ALL
