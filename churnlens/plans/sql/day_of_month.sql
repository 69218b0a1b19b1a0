-- Distinct usage rows per (user, day of month).
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, CAST(day(end_use_date) AS INTEGER) AS dom, count(*) AS n FROM u GROUP BY 1, 2
