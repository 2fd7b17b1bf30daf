-- Experiment assignment log after every ingest hour has run in order.
-- A (request, label) key seen in consecutive ingest hours is kept in the
-- 1st, 3rd, 5th ... hour of each run of consecutive hours.
WITH ev AS (
    SELECT event_hour, CASE WHEN json_valid(src) THEN src END AS j
    FROM adserver_ingest WHERE event_type = 'experimental-group'
), cand AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(json_extract_string(j, '$$.timestamp'),
                                    '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
             THEN try_cast(replace(json_extract_string(j, '$$.timestamp'), ' ', 'T') AS TIMESTAMP)
        END AS experiment_assignment_timestamp,
        strftime(event_hour, '%Y-%m-%dT%H:00:00') AS etl_batch_tag,
        event_hour,
        json_extract_string(j, '$$.data.adserverRequestId') AS adserver_request_id,
        json_extract_string(x.value, '$$.label') AS experiment_label,
        json_extract_string(x.value, '$$.group') AS experiment_group
    FROM ev, json_each(CASE WHEN json_type(j, '$$.data.experiments') = 'ARRAY' THEN j END,
                       '$$.data.experiments') x
), key_hours AS (
    SELECT DISTINCT adserver_request_id, experiment_label, event_hour FROM cand
    WHERE adserver_request_id IS NOT NULL AND experiment_label IS NOT NULL
), runs AS (
    SELECT *, epoch(event_hour) / 3600 - row_number() OVER (
               PARTITION BY adserver_request_id, experiment_label ORDER BY event_hour) AS run
    FROM key_hours
), positions AS (
    SELECT *, row_number() OVER (
               PARTITION BY adserver_request_id, experiment_label, run ORDER BY event_hour) AS pos
    FROM runs
), kept AS (
    SELECT c.* FROM cand c
    WHERE c.adserver_request_id IS NULL OR c.experiment_label IS NULL
       OR EXISTS (SELECT 1 FROM positions p
                  WHERE p.adserver_request_id = c.adserver_request_id
                    AND p.experiment_label = c.experiment_label
                    AND p.event_hour = c.event_hour AND p.pos % 2 = 1)
)
SELECT experiment_assignment_timestamp,
       date_trunc('hour', experiment_assignment_timestamp) AS experiment_assignment_hour,
       date_trunc('day', experiment_assignment_timestamp) AS experiment_assignment_day,
       etl_batch_tag, adserver_request_id, experiment_label, experiment_group
FROM kept
