-- Daily gross revenue and served impressions per DSP and seat.
SELECT event_day, dsp_id, seat_id,
       CAST(coalesce(sum(exchange_gross_revenue_usd), 0) AS DECIMAL(26, 5)) AS exchange_gross_revenue_usd,
       CAST(sum(server_impression_count) AS BIGINT) AS server_impression_count
FROM beacon_facts GROUP BY ALL
