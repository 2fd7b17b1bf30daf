-- Daily impression requests and delivery per placement domain, full outer join.
WITH s AS (
    SELECT impression_request_day AS event_day,
           coalesce(placement_domain_key, '[unknown_placement_domain]') AS placement_domain_key,
           count(DISTINCT adserver_request_id) AS impression_request_count
    FROM impression_requests GROUP BY ALL
), d AS (
    SELECT event_day, coalesce(placement_domain_key, '[unknown_placement_domain]') AS placement_domain_key,
           sum(impression_rendered_count) AS r, sum(server_impression_count) AS si,
           sum(exchange_gross_revenue_usd) AS rev
    FROM beacon_facts GROUP BY ALL
)
SELECT coalesce(s.event_day, d.event_day) AS event_day,
       coalesce(s.placement_domain_key, d.placement_domain_key) AS placement_domain_key,
       CAST(coalesce(s.impression_request_count, 0) AS BIGINT) AS impression_request_count,
       CAST(coalesce(d.r, 0) AS BIGINT) AS impression_rendered_count,
       CAST(coalesce(d.si, 0) AS BIGINT) AS server_impression_count,
       CAST(coalesce(d.rev, 0) AS DECIMAL(26, 5)) AS exchange_gross_revenue_usd
FROM s FULL JOIN d ON s.event_day = d.event_day AND s.placement_domain_key = d.placement_domain_key
