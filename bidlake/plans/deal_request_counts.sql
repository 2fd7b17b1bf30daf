-- Sampled bid-request counts per hour, source, deal and dimensions.
WITH req AS (
    SELECT bid_request_hour, bid_request_day, adserver_request_id, endpoint_source_id,
           CASE WHEN json_valid(imp_pmp_json) THEN imp_pmp_json END AS pmp,
           has_native_bid_request, has_video_bid_request, has_banner_bid_request
    FROM bid_request_imps
    WHERE bid_request_hour BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$end'
), imp AS (
    SELECT adserver_request_id, impression_request_hour, placement_domain_key AS pdk, country_code AS cc,
           user_agent_device_category AS dev, user_agent_browser AS br
    FROM impression_requests
    WHERE impression_request_hour BETWEEN TIMESTAMP '$lookback_start' AND TIMESTAMP '$end'
), flat AS (
    SELECT r.*, i.pdk, i.cc, i.dev, i.br, e.deal_id
    FROM req r
    LEFT JOIN imp i ON r.adserver_request_id = i.adserver_request_id AND $pair_condition
    LEFT JOIN LATERAL (
        SELECT json_extract_string(x.value, '$$.id') AS deal_id FROM json_each(CASE WHEN json_type(r.pmp, '$$.deals') = 'ARRAY' THEN r.pmp END, '$$.deals') x
    ) e ON TRUE
), per_request AS (
    SELECT bid_request_hour AS event_hour, bid_request_day AS event_day, adserver_request_id,
           endpoint_source_id AS source_id,
           coalesce(deal_id, '[no_deal_id]') AS deal_id,
           coalesce(pdk, '[unknown_placement_domain]') AS placement_domain_key,
           coalesce(cc, 'unknown_country') AS country_code,
           coalesce(dev, '[unknown_user_agent_device_category]') AS user_agent_device_category,
           coalesce(br, '[unknown_user_agent_browser]') AS user_agent_browser,
           max(CAST(has_native_bid_request AS INTEGER)) AS nat,
           max(CAST(has_video_bid_request AS INTEGER)) AS vid,
           max(CAST(has_banner_bid_request AS INTEGER)) AS ban
    FROM flat
    GROUP BY ALL
)
SELECT event_hour, event_day, source_id, deal_id, placement_domain_key, country_code,
       user_agent_device_category, user_agent_browser,
       CAST(count(*) * $rate AS BIGINT) AS bid_request_count,
       CAST(count(*) FILTER (WHERE nat = 1) * $rate AS BIGINT) AS native_bid_request_count,
       CAST(count(*) FILTER (WHERE vid = 1) * $rate AS BIGINT) AS video_bid_request_count,
       CAST(count(*) FILTER (WHERE ban = 1) * $rate AS BIGINT) AS banner_bid_request_count
FROM per_request
GROUP BY event_hour, event_day, source_id, deal_id, placement_domain_key, country_code,
         user_agent_device_category, user_agent_browser
