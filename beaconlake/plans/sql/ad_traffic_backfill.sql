SELECT ad_id, day, impressions, clicks FROM fresh_traffic
