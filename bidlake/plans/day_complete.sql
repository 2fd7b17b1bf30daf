-- '24' if none of the day's hours, from midnight on, falls short of the rows it needs.
SELECT '24' AS count_of_hours_with_enough_data
WHERE $is_open AND NOT EXISTS (
    SELECT clock.t
    FROM generate_series(TIMESTAMP '$day 00:00:00', TIMESTAMP '$day 23:00:00', INTERVAL 1 HOUR) clock(t)
    LEFT JOIN (SELECT $hour_col AS filled FROM $table WHERE $day_col = DATE '$day') facts ON facts.filled = clock.t
    GROUP BY clock.t
    HAVING count(facts.filled) < $min_rows)
