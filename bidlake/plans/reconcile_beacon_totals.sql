-- Days and sources whose delivery totals differ between the delivery fact and the deal aggregate.
WITH f AS (SELECT event_day, source_id, sum(server_impression_count) AS c, sum(exchange_gross_revenue_usd) AS a
           FROM beacon_facts GROUP BY ALL),
     g AS (SELECT event_day, source_id, sum(server_impression_count) AS c, sum(exchange_gross_revenue_usd) AS a
           FROM deal_performance GROUP BY ALL),
     j AS (
        SELECT coalesce(f.event_day, g.event_day) AS event_day, coalesce(f.source_id, g.source_id) AS source_id,
               CAST(coalesce(f.c, 0) AS BIGINT) AS fact_server_impression_count,
               CAST(coalesce(g.c, 0) AS BIGINT) AS aggregate_server_impression_count,
               CAST(coalesce(f.a, 0) AS DECIMAL(26, 5)) AS fact_exchange_gross_revenue_usd,
               CAST(coalesce(g.a, 0) AS DECIMAL(26, 5)) AS aggregate_exchange_gross_revenue_usd
        FROM f FULL JOIN g ON f.event_day IS NOT DISTINCT FROM g.event_day
                          AND f.source_id IS NOT DISTINCT FROM g.source_id)
SELECT * FROM j
WHERE fact_server_impression_count <> aggregate_server_impression_count
   OR fact_exchange_gross_revenue_usd <> aggregate_exchange_gross_revenue_usd
