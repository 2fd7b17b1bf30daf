-- Rows and hours at the hourly minimum per watched table and day of the week.
WITH rows_ AS ($rows),
mins AS ($mins),
per_hour AS (SELECT table_name, period_start, count(*) AS n FROM rows_
             WHERE period_start BETWEEN TIMESTAMP '$start' AND TIMESTAMP '$start' + INTERVAL ($hours) HOUR
             GROUP BY ALL),
days AS (SELECT CAST(TIMESTAMP '$start' + INTERVAL (i) DAY AS DATE) AS event_day FROM range(0, $days + 1) t(i))
SELECT m.table_name, d.event_day,
       CAST(coalesce((SELECT sum(n) FROM per_hour p WHERE p.table_name = m.table_name
                      AND CAST(p.period_start AS DATE) = d.event_day), 0) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM per_hour p WHERE p.table_name = m.table_name
             AND CAST(p.period_start AS DATE) = d.event_day AND p.n >= m.min_rows) AS INTEGER) AS hours_with_enough_rows,
       (SELECT count(*) FROM per_hour p WHERE p.table_name = m.table_name
             AND CAST(p.period_start AS DATE) = d.event_day AND p.n >= m.min_rows) = 24 AS ready
FROM mins m, days d
