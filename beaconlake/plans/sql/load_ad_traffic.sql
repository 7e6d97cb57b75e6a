WITH loaded AS (SELECT * FROM fresh_traffic WHERE day = '2019-06-06')
SELECT ad_id, day, impressions, clicks FROM loaded
UNION ALL
SELECT ad_id, day, impressions, clicks FROM ad_traffic ANTI JOIN loaded USING (ad_id, day)
