-- Bid errors per hour, DSP and kind; copies of an error are equal rows.
SELECT error_hour, error_day, dsp_id, lower(error_kind) AS error_kind, count(*) AS error_count,
       count(DISTINCT adserver_request_id) AS request_count, count(*) FILTER (seat_id IS NULL) AS without_seat_count
FROM (SELECT DISTINCT * FROM bid_errors) e GROUP BY ALL
