-- Exact users per deal in the 24 hours up to each hour.
WITH reached AS ($reached),
hours AS (SELECT unnest(generate_series(min(win_hour), max(win_hour), INTERVAL 1 HOUR)) AS window_end_hour FROM auction_wins)
SELECT deal_id, window_end_hour, count(DISTINCT user_id) AS users
FROM reached JOIN hours ON win_hour BETWEEN window_end_hour - INTERVAL 23 HOUR AND window_end_hour
GROUP BY ALL
