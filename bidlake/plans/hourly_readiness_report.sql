-- Rows per watched table and hour of the week, with the ready flag.
WITH rows_ AS ($rows),
mins AS ($mins),
hours AS (SELECT TIMESTAMP '$start' + INTERVAL (i) HOUR AS period_start FROM range(0, $hours + 1) t(i))
SELECT m.table_name, h.period_start,
       (SELECT count(*) FROM rows_ r WHERE r.table_name = m.table_name AND r.period_start = h.period_start) AS row_count,
       CAST(m.min_rows AS BIGINT) AS min_rows,
       (SELECT count(*) FROM rows_ r WHERE r.table_name = m.table_name AND r.period_start = h.period_start) >= m.min_rows AS ready
FROM mins m, hours h
