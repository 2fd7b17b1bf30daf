-- Daily beacons per experiment label, group and beacon type.
WITH m AS (
    SELECT DISTINCT json_extract_string(j, '$$.data.adserverRequestId') AS adserver_request_id,
           json_extract_string(x.value, '$$.label') AS experiment_label,
           json_extract_string(x.value, '$$.group') AS experiment_group
    FROM (SELECT CASE WHEN json_valid(src) THEN src END AS j FROM adserver_ingest
          WHERE event_type = 'experimental-group') ev,
         json_each(CASE WHEN json_type(j, '$$.data.experiments') = 'ARRAY' THEN j END, '$$.data.experiments') x
), b AS (
    SELECT DISTINCT beacon_id, adserver_request_id, beacon_type, CAST(event_timestamp AS DATE) AS event_day
    FROM beacon_ingest WHERE event_timestamp IS NOT NULL
)
SELECT b.event_day, m.experiment_label, m.experiment_group, b.beacon_type,
       count(DISTINCT b.beacon_id) AS beacon_count, count(DISTINCT b.adserver_request_id) AS request_count
FROM b JOIN m ON b.adserver_request_id = m.adserver_request_id
WHERE m.adserver_request_id IS NOT NULL AND m.experiment_label IS NOT NULL AND m.experiment_group IS NOT NULL
GROUP BY ALL
