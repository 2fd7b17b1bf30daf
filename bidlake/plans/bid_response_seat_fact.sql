-- Hourly bids per DSP seat and supply source.
SELECT event_hour, event_day, dsp_id, seat_id, source_id,
       CAST(sum(bid_count) AS BIGINT) AS bid_count,
       CAST(sum(bid_amount_usd) AS DECIMAL(30, 10)) AS bid_amount_usd,
       count(DISTINCT deal_id) FILTER (WHERE deal_id <> '[no_deal_id]') AS deal_count,
       count(*) AS fact_rows
FROM bid_facts
GROUP BY ALL
