SELECT t.ad_id, t.day,
       (sum(h.impressions) FILTER (t.on_date - h.on_date < 7))::BIGINT AS impressions_7d,
       (sum(h.clicks) FILTER (t.on_date - h.on_date < 7))::BIGINT AS clicks_7d,
       clicks_7d / nullif(impressions_7d + clicks_7d, 0) AS rate_7d,
       sum(h.clicks) FILTER (t.on_date - h.on_date >= 7)
           / nullif(sum(h.impressions + h.clicks) FILTER (t.on_date - h.on_date >= 7), 0)
           AS previous_rate_7d
FROM dated_traffic t
JOIN dated_traffic h ON h.ad_id = t.ad_id AND h.on_date BETWEEN t.on_date - 13 AND t.on_date
GROUP BY t.ad_id, t.day
