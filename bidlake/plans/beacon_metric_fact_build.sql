-- Delivery per hour, source, deal, dimensions, DSP and seat, from single beacons, wins and bids.
WITH first_rows AS (
  SELECT * FROM impression_requests
  QUALIFY row_number() OVER (PARTITION BY adserver_request_id ORDER BY impression_request_timestamp,
    publisher_id NULLS FIRST, placement_domain_key NULLS FIRST, country_code NULLS FIRST,
    user_agent_device_category NULLS FIRST, user_agent_browser NULLS FIRST) = 1),
sources AS (SELECT adserver_request_id, min(endpoint_source_id) AS source_id FROM bid_request_imps GROUP BY ALL),
won AS (
  SELECT w.adserver_request_id, w.dsp_id, w.seat_id, coalesce(s.deal_id, '[no_deal_id]') AS deal_id, s.bid_amount_usd
  FROM auction_wins w LEFT JOIN seat_bids s USING (adserver_request_id, imp_id, dsp_id, seat_id)
  QUALIFY row_number() OVER (PARTITION BY w.adserver_request_id
                             ORDER BY s.bid_amount_usd DESC NULLS LAST, s.deal_id DESC NULLS LAST) = 1)
SELECT date_trunc('hour', event_timestamp)::TIMESTAMP AS event_hour, event_timestamp::DATE AS event_day, source_id, deal_id,
       placement_domain_key, country_code, user_agent_device_category, user_agent_browser, dsp_id, seat_id,
       count(*) FILTER (beacon_type = 'rendered'), count(*) FILTER (beacon_type = 'viewable'),
       count(*) FILTER (beacon_type = 'click'), count(*) FILTER (beacon_type = 'video_start'),
       count(*) FILTER (beacon_type = 'video_complete'), count(*) FILTER (beacon_type = 'qr_scan'),
       count(*) FILTER (beacon_type NOT IN ('rendered', 'viewable', 'click', 'video_start', 'video_complete', 'qr_scan')),
       count(DISTINCT adserver_request_id), coalesce(sum(bid_amount_usd) FILTER (beacon_type = 'rendered'), 0)
FROM (SELECT DISTINCT * FROM beacon_ingest WHERE event_timestamp IS NOT NULL) b
LEFT JOIN first_rows USING (adserver_request_id) LEFT JOIN sources USING (adserver_request_id)
LEFT JOIN won USING (adserver_request_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
