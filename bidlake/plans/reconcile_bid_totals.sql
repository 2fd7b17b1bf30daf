-- Days and sources whose bid totals differ between the bid fact and the deal aggregate.
WITH f AS (SELECT event_day, source_id, sum(bid_count) AS c, sum(bid_amount_usd) AS a FROM bid_facts GROUP BY ALL),
     g AS (SELECT event_day, source_id, sum(bid_count) AS c, sum(bid_amount_usd) AS a FROM deal_performance GROUP BY ALL),
     j AS (
        SELECT coalesce(f.event_day, g.event_day) AS event_day, coalesce(f.source_id, g.source_id) AS source_id,
               CAST(coalesce(f.c, 0) AS BIGINT) AS fact_bid_count, CAST(coalesce(g.c, 0) AS BIGINT) AS aggregate_bid_count,
               CAST(coalesce(f.a, 0) AS DECIMAL(30, 10)) AS fact_bid_amount_usd,
               CAST(coalesce(g.a, 0) AS DECIMAL(30, 10)) AS aggregate_bid_amount_usd
        FROM f FULL JOIN g ON f.event_day IS NOT DISTINCT FROM g.event_day
                          AND f.source_id IS NOT DISTINCT FROM g.source_id)
SELECT * FROM j
WHERE fact_bid_count <> aggregate_bid_count OR fact_bid_amount_usd <> aggregate_bid_amount_usd
