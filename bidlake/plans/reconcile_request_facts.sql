-- Distinct requests or pairs of each hour, against the same counted within the groups of the fact.
WITH impression_groups AS (
    SELECT impression_request_hour AS h, count(DISTINCT adserver_request_id) AS n FROM impression_requests
    GROUP BY impression_request_hour, impression_request_day, publisher_id, placement_domain_key, country_code,
             user_agent_device_category, user_agent_browser
), request_groups AS (
    SELECT bid_request_hour AS h, $rate * count(DISTINCT adserver_request_id) AS n FROM bid_request_imps
    GROUP BY bid_request_hour, bid_request_day, endpoint_source_id
), segment_groups AS (
    SELECT segment_hour AS h, count(DISTINCT segment_id) AS n FROM audience_segments
    GROUP BY segment_hour, adserver_request_id
), counts AS (
    SELECT 'impression_request_fact' AS check_name, l.h, l.n, (SELECT sum(n) FROM impression_groups g WHERE g.h = l.h) AS f
    FROM (SELECT impression_request_hour AS h, count(DISTINCT adserver_request_id) AS n
          FROM impression_requests GROUP BY 1) l
    UNION ALL
    SELECT 'bid_request_fact', l.h, l.n, (SELECT sum(n) FROM request_groups g WHERE g.h = l.h)
    FROM (SELECT bid_request_hour AS h, $rate * count(DISTINCT adserver_request_id) AS n FROM bid_request_imps GROUP BY 1) l
    UNION ALL
    SELECT 'audience_segment_sets', l.h, l.n, (SELECT sum(n) FROM segment_groups g WHERE g.h = l.h)
    FROM (SELECT segment_hour AS h, count(DISTINCT (adserver_request_id, segment_id)) AS n
          FROM audience_segments GROUP BY 1) l
)
SELECT check_name, h AS event_hour, n AS log_count, f::BIGINT AS fact_count, (f - n)::BIGINT AS difference, f = n AS passed
FROM counts
