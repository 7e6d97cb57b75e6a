SELECT year(impression_at)::INTEGER AS year, month(impression_at)::INTEGER AS month,
       impression_at::DATE AS impression_date, count(*) AS row_count,
       count(click_at) AS clicked_rows, count(DISTINCT ad_id) AS ads
FROM advertising_pairs
WHERE impression_at IS NOT NULL
GROUP BY ALL
