-- Sorted distinct segment ids per request and hour.
SELECT adserver_request_id, segment_hour, list_sort(list(DISTINCT segment_id)) AS segment_ids,
       CAST(count(DISTINCT segment_id) AS INTEGER) AS segment_count
FROM audience_segments GROUP BY ALL
