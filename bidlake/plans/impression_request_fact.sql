-- Hourly impression requests per publisher and logged dimensions.
SELECT impression_request_hour, impression_request_day, publisher_id, placement_domain_key, country_code,
       user_agent_device_category, user_agent_browser,
       count(DISTINCT adserver_request_id) AS impression_request_count,
       count(DISTINCT adserver_request_id) FILTER (WHERE is_fraud) AS fraud_request_count,
       count(DISTINCT adserver_request_id) FILTER (WHERE filter_reason IS NOT NULL) AS filtered_request_count
FROM impression_requests
GROUP BY ALL
