-- Single bids with their request's source and the dimensions of its first impression row.
WITH first_rows AS (
  SELECT * FROM impression_requests
  QUALIFY row_number() OVER (PARTITION BY adserver_request_id ORDER BY impression_request_timestamp,
    publisher_id NULLS FIRST, placement_domain_key NULLS FIRST, country_code NULLS FIRST,
    user_agent_device_category NULLS FIRST, user_agent_browser NULLS FIRST) = 1)
SELECT bid_hour AS event_hour, bid_day AS event_day,
       (SELECT min(endpoint_source_id) FROM bid_request_imps r WHERE r.adserver_request_id = b.adserver_request_id) AS source_id,
       coalesce(deal_id, '[no_deal_id]') AS deal_id, placement_domain_key, country_code, user_agent_device_category,
       user_agent_browser, dsp_id, seat_id, count(*) AS bid_count, sum(bid_amount_usd) AS bid_amount_usd
FROM (SELECT DISTINCT * FROM seat_bids) b LEFT JOIN first_rows i ON i.adserver_request_id = b.adserver_request_id
GROUP BY ALL
