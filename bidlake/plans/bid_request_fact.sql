-- Hourly sampled bid requests, imps and unmatched requests per source.
SELECT bid_request_hour, bid_request_day, endpoint_source_id,
       CAST(count(DISTINCT adserver_request_id) * $rate AS BIGINT) AS bid_request_count,
       CAST(count(DISTINCT (adserver_request_id, imp_id)) * $rate AS BIGINT) AS imp_count,
       CAST(count(DISTINCT adserver_request_id) FILTER (WHERE adserver_request_id NOT IN
            (SELECT adserver_request_id FROM impression_requests WHERE adserver_request_id IS NOT NULL))
            * $rate AS BIGINT) AS unmatched_request_count
FROM bid_request_imps
GROUP BY ALL
