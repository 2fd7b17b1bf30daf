-- Label sets per assignment hour and request, as each hourly run writes them:
-- the run of ingest hour H sees rows assigned to H with tags up to T(H).
WITH log AS ($assignments),
run_hours AS (SELECT DISTINCT event_hour AS h FROM adserver_ingest)
SELECT l.experiment_assignment_hour, l.adserver_request_id,
       list_sort(coalesce(list(DISTINCT l.experiment_group || ':' || l.experiment_label)
                          FILTER (WHERE l.experiment_group IS NOT NULL AND l.experiment_label IS NOT NULL),
                          [])) AS experiment_group_labels
FROM log l JOIN run_hours r ON l.experiment_assignment_hour = r.h
WHERE l.etl_batch_tag <= strftime(l.experiment_assignment_hour, '%Y-%m-%dT%H:00:00')
GROUP BY 1, 2
