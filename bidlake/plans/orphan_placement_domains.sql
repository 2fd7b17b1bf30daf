-- Placement domains of impression requests missing from the placement-domain table.
SELECT placement_domain_key, count(DISTINCT adserver_request_id) AS request_count,
       min(impression_request_hour) AS first_seen_hour
FROM impression_requests
WHERE placement_domain_key IS NOT NULL
  AND placement_domain_key NOT IN (SELECT placement_domain_key FROM placement_domains
                                   WHERE placement_domain_key IS NOT NULL)
GROUP BY ALL
