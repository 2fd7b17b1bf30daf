-- Total exchange gross revenue and row count per day of the deal aggregate.
SELECT event_day, CAST(sum(exchange_gross_revenue_usd) AS DECIMAL(26, 5)) AS total_exchange_gross_revenue_usd,
       count(*) AS row_count
FROM deal_performance GROUP BY ALL
