-- Request ids logged more than once, with their number of distinct dimension sets.
SELECT adserver_request_id, count(*) AS row_count,
       count(DISTINCT (placement_domain_key, country_code, user_agent_device_category, user_agent_browser))
           AS dimension_sets
FROM impression_requests
GROUP BY ALL
HAVING count(*) > 1
