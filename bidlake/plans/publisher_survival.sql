-- Survival curve of publishers; those still active at the end of the data only count as at risk.
WITH spans AS (
    SELECT publisher_id, date_diff('day', min(impression_request_day), max(impression_request_day)) + 1 AS days,
           date_diff('day', max(impression_request_day),
                     (SELECT max(impression_request_day) FROM impression_requests)) >= $quiet_days AS lapsed
    FROM impression_requests WHERE publisher_id IS NOT NULL GROUP BY ALL
), curve AS (
    SELECT t.days, (SELECT count(*) FROM spans s WHERE s.days >= t.days) AS at_risk, count(*) FILTER (WHERE t.lapsed) AS lapsed
    FROM spans t GROUP BY ALL
)
SELECT c.days AS duration_days, c.at_risk AS at_risk_count, c.lapsed AS lapsed_count,
       (SELECT product(1 - e.lapsed / e.at_risk) FROM curve e WHERE e.days <= c.days) AS survival_share
FROM curve c
