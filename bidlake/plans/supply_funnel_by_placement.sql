-- Each measure looked up on its own for every day and placement domain found on any side.
WITH i AS (SELECT *, coalesce(placement_domain_key, '[unknown_placement_domain]') AS k FROM impression_requests),
r AS (SELECT b.*, coalesce(i.k, '[unknown_placement_domain]') AS k
      FROM bid_request_imps b LEFT JOIN i ON i.adserver_request_id = b.adserver_request_id),
b AS (SELECT *, coalesce(placement_domain_key, '[unknown_placement_domain]') AS k FROM bid_facts),
d AS (SELECT *, coalesce(placement_domain_key, '[unknown_placement_domain]') AS k FROM beacon_facts),
all_keys AS (SELECT impression_request_day AS event_day, k FROM i UNION SELECT bid_request_day, k FROM r
             UNION SELECT event_day, k FROM b UNION SELECT event_day, k FROM d),
i2 AS (SELECT impression_request_day AS event_day, k, count(DISTINCT adserver_request_id) AS n,
              count(DISTINCT adserver_request_id) FILTER (is_fraud) AS fraud,
              count(DISTINCT adserver_request_id) FILTER (filter_reason = 'rate_limited') AS throttled FROM i GROUP BY ALL),
r2 AS (SELECT bid_request_day AS event_day, k, $rate * count(DISTINCT adserver_request_id) AS n,
              $rate * count(DISTINCT (adserver_request_id, imp_id)) AS imps FROM r GROUP BY ALL),
b2 AS (SELECT event_day, k, count(DISTINCT (dsp_id, seat_id)) AS seats, sum(bid_count) AS n, sum(bid_amount_usd) AS usd
       FROM b GROUP BY ALL),
d2 AS (SELECT event_day, k, sum(impression_rendered_count) AS rendered, sum(server_impression_count) AS served,
              sum(exchange_gross_revenue_usd) AS usd FROM d GROUP BY ALL)
SELECT event_day, k AS placement_domain_key, coalesce(i2.n, 0) AS impression_request_count,
       coalesce(fraud, 0) AS fraud_request_count, coalesce(throttled, 0) AS throttled_request_count,
       coalesce(r2.n, 0) AS bid_request_count, coalesce(imps, 0) AS imp_count, coalesce(seats, 0) AS responding_seat_count,
       coalesce(b2.n, 0)::BIGINT AS bid_count, coalesce(b2.usd, 0)::DECIMAL(30, 10) AS bid_amount_usd,
       coalesce(rendered, 0)::BIGINT AS impression_rendered_count, coalesce(served, 0)::BIGINT AS server_impression_count,
       coalesce(d2.usd, 0)::DECIMAL(26, 5) AS exchange_gross_revenue_usd
FROM all_keys LEFT JOIN i2 USING (event_day, k) LEFT JOIN r2 USING (event_day, k)
LEFT JOIN b2 USING (event_day, k) LEFT JOIN d2 USING (event_day, k)
