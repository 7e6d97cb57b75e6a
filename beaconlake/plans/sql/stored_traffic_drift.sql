SELECT ad_id, day,
       CASE WHEN s.ad_id IS NULL THEN 'missing' WHEN f.ad_id IS NULL THEN 'extra'
            ELSE 'stale' END AS status,
       s.impressions AS stored_impressions, s.clicks AS stored_clicks,
       f.impressions AS fresh_impressions, f.clicks AS fresh_clicks
FROM ad_traffic s FULL JOIN fresh_traffic f USING (ad_id, day)
WHERE day BETWEEN '2019-05-27' AND '2019-06-09'
  AND (s.impressions = f.impressions AND s.clicks = f.clicks) IS NOT TRUE
