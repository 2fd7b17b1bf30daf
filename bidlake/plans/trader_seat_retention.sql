-- Earning seats per day with retention against the previous day.
WITH e AS (
    SELECT seat_id, event_day, sum(exchange_gross_revenue_usd) AS revenue
    FROM beacon_facts GROUP BY ALL HAVING sum(exchange_gross_revenue_usd) > 0
)
SELECT seat_id, event_day, CAST(revenue AS DECIMAL(26, 5)) AS revenue,
       EXISTS (SELECT 1 FROM e p WHERE p.seat_id = e.seat_id
               AND p.event_day = e.event_day - INTERVAL 1 DAY) AS earned_previous_day,
       (SELECT min(p.event_day) FROM e p WHERE p.seat_id = e.seat_id) AS first_earning_day
FROM e
