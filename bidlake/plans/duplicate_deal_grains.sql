-- Grains held by more than one row of the deal aggregate.
SELECT event_day, source_id, deal_id, placement_domain_key, country_code, user_agent_device_category,
       user_agent_browser, count(*) AS row_count
FROM deal_performance
GROUP BY ALL
HAVING count(*) > 1
