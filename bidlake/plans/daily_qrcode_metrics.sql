-- Scans and served impressions of each day that has either.
WITH s AS (SELECT event_timestamp::DATE AS event_day, count(DISTINCT beacon_id) AS scans,
                  count(DISTINCT adserver_request_id) AS requests
           FROM beacon_ingest WHERE beacon_type = 'qr_scan' AND event_timestamp IS NOT NULL GROUP BY 1),
d AS (SELECT event_day, sum(server_impression_count)::BIGINT AS served FROM beacon_facts GROUP BY 1)
SELECT event_day, coalesce(scans, 0) AS qr_scan_count, coalesce(requests, 0) AS scanned_request_count,
       coalesce(served, 0) AS server_impression_count,
       CASE WHEN served > 0 THEN (coalesce(scans, 0) * 1000 / served)::DECIMAL(18, 6) END AS scans_per_mille
FROM s FULL JOIN d USING (event_day)
