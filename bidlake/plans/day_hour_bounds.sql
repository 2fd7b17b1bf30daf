-- First and last hour and distinct hours per day of the delivery fact.
SELECT event_day, min(event_hour) AS first_hour, max(event_hour) AS last_hour,
       count(DISTINCT event_hour) AS hours_present
FROM beacon_facts GROUP BY ALL
