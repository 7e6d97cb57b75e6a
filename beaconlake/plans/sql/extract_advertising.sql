SELECT ad_id, impression_at, click_at, 2019 AS year, 6 AS month FROM advertising_pairs
