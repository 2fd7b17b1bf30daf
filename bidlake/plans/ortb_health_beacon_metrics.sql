-- Health counts of each hour's beacons; copies of a beacon are equal rows.
WITH b AS (SELECT *, count(*) AS copies FROM beacon_ingest WHERE event_timestamp IS NOT NULL GROUP BY ALL)
SELECT date_trunc('hour', event_timestamp)::TIMESTAMP AS event_hour, event_timestamp::DATE AS event_day,
       count(*) AS beacon_count, sum(copies - 1)::BIGINT AS repeated_delivery_count, count(source_bucket) AS replayed_count,
       count(*) FILTER (json_extract_string(payload, '$$.t') IS DISTINCT FROM beacon_type) AS payload_mismatch_count,
       count(*) FILTER (adserver_request_id NOT IN (SELECT adserver_request_id FROM auction_wins)) AS without_win_count,
       count(*) FILTER (adserver_request_id IN (SELECT adserver_request_id FROM audience_segments
                                                WHERE adserver_request_id IS NOT NULL)) AS with_segments_count
FROM b GROUP BY 1, 2
