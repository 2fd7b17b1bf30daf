-- Publisher activity per day with retention against the previous day.
WITH a AS (
    SELECT publisher_id, impression_request_day AS activity_day,
           count(DISTINCT adserver_request_id) AS request_count
    FROM impression_requests WHERE publisher_id IS NOT NULL GROUP BY ALL
)
SELECT publisher_id, activity_day,
       EXISTS (SELECT 1 FROM a p WHERE p.publisher_id = a.publisher_id
               AND p.activity_day = a.activity_day - INTERVAL 1 DAY) AS active_previous_day,
       (SELECT count(*) FROM a p WHERE p.publisher_id = a.publisher_id
               AND p.activity_day <= a.activity_day) AS active_days_to_date,
       request_count
FROM a
