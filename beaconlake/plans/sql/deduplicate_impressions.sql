SELECT impression_id, ad_id, occurred_at, arrived_at,
       CASE WHEN impression_id IS NULL OR ad_id IS NULL THEN 1
            ELSE count(*) OVER (PARTITION BY ad_id, impression_id) END AS copies
FROM typed_impressions
QUALIFY impression_id IS NULL OR ad_id IS NULL
     OR row_number() OVER (PARTITION BY ad_id, impression_id
                           ORDER BY arrived_at, occurred_at NULLS LAST) = 1
