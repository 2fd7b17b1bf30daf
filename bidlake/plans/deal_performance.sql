-- Deal performance per day and grain: every input gives rows with its own measures, and a
-- measure is the sum over all rows of a grain.  Parameters: the request-count statement, the
-- filter on the bid and delivery facts, and the batch tag.
WITH measured AS (
    SELECT * EXCLUDE (event_hour) FROM ($request_counts) requests
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_hour, dsp_id, seat_id) FROM bid_facts WHERE $fact_filter
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_hour, dsp_id, seat_id) FROM beacon_facts WHERE $fact_filter
)
SELECT '$tag' AS etl_batch_tag, event_day, source_id, deal_id, placement_domain_key, country_code,
       user_agent_device_category, user_agent_browser,
       CAST(coalesce(sum(bid_request_count), 0) AS BIGINT) AS bid_request_count,
       CAST(coalesce(sum(native_bid_request_count), 0) AS BIGINT) AS native_bid_request_count,
       CAST(coalesce(sum(video_bid_request_count), 0) AS BIGINT) AS video_bid_request_count,
       CAST(coalesce(sum(banner_bid_request_count), 0) AS BIGINT) AS banner_bid_request_count,
       CAST(coalesce(sum(bid_count), 0) AS BIGINT) AS bid_count,
       CAST(coalesce(sum(bid_amount_usd), 0) AS DECIMAL(20, 10)) AS bid_amount_usd,
       CAST(coalesce(sum(impression_rendered_count), 0) AS BIGINT) AS impression_rendered_count,
       CAST(coalesce(sum(server_impression_count), 0) AS BIGINT) AS server_impression_count,
       CAST(coalesce(sum(exchange_gross_revenue_usd), 0) AS DECIMAL(16, 5)) AS exchange_gross_revenue_usd
FROM measured
GROUP BY ALL
