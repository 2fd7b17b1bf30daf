-- Hourly delivery per source, DSP and seat.
SELECT event_hour, event_day, source_id, dsp_id, seat_id,
       CAST(sum(impression_rendered_count) AS BIGINT) AS impression_rendered_count,
       CAST(sum(server_impression_count) AS BIGINT) AS server_impression_count,
       CAST(sum(exchange_gross_revenue_usd) AS DECIMAL(26, 5)) AS exchange_gross_revenue_usd
FROM beacon_facts
GROUP BY ALL
