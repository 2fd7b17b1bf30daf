-- Hours that are far from the median of their time of day.
WITH report AS ($report),
usual AS (SELECT *, median(row_count) OVER (PARTITION BY table_name, hour(period_start)) AS baseline FROM report),
spread AS (SELECT *, median(abs(row_count - baseline)) OVER (PARTITION BY table_name, hour(period_start)) AS spread FROM usual)
SELECT table_name, period_start, row_count, baseline, spread,
       abs(row_count - baseline) > $spreads * spread AND abs(row_count - baseline) > $share * baseline AS unusual
FROM spread
