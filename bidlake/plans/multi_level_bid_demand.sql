-- Daily bids and delivery per DSP and seat, full outer join.
WITH b AS (
    SELECT event_day, dsp_id, seat_id, sum(bid_count) AS bc, sum(bid_amount_usd) AS ba
    FROM bid_facts GROUP BY ALL
), d AS (
    SELECT event_day, dsp_id, seat_id, sum(impression_rendered_count) AS r,
           sum(server_impression_count) AS si, sum(exchange_gross_revenue_usd) AS rev
    FROM beacon_facts GROUP BY ALL
)
SELECT coalesce(b.event_day, d.event_day) AS event_day, coalesce(b.dsp_id, d.dsp_id) AS dsp_id,
       coalesce(b.seat_id, d.seat_id) AS seat_id,
       CAST(coalesce(b.bc, 0) AS BIGINT) AS bid_count,
       CAST(coalesce(b.ba, 0) AS DECIMAL(30, 10)) AS bid_amount_usd,
       CAST(coalesce(d.r, 0) AS BIGINT) AS impression_rendered_count,
       CAST(coalesce(d.si, 0) AS BIGINT) AS server_impression_count,
       CAST(coalesce(d.rev, 0) AS DECIMAL(26, 5)) AS exchange_gross_revenue_usd
FROM b FULL JOIN d ON b.event_day = d.event_day AND b.dsp_id IS NOT DISTINCT FROM d.dsp_id
                  AND b.seat_id IS NOT DISTINCT FROM d.seat_id
