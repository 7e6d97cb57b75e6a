SELECT ad_id, count(*) AS impressions, (sum(count(*)) OVER ())::BIGINT AS total_impressions
FROM raw_impressions
WHERE ad_id IS NOT NULL
GROUP BY ad_id
QUALIFY 200 * impressions >= total_impressions
