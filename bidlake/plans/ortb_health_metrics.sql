-- Daily health counts of raw impression requests.
SELECT impression_request_day, count(*) AS row_count,
       count(*) FILTER (WHERE placement_domain_key IS NULL) AS null_placement_rows,
       count(*) FILTER (WHERE country_code IS NULL) AS null_country_rows,
       count(*) FILTER (WHERE user_agent_device_category IS NULL) AS null_device_rows,
       count(*) FILTER (WHERE user_agent_browser IS NULL) AS null_browser_rows,
       count(*) FILTER (WHERE is_fraud) AS fraud_rows,
       count(*) FILTER (WHERE filter_reason IS NOT NULL) AS filtered_rows,
       count(DISTINCT adserver_request_id) AS request_count
FROM impression_requests GROUP BY ALL
