-- Total duration (non-null values, 0 if none) and rows per user and day.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, CAST(end_use_date AS DATE) AS day, coalesce(sum(usage_duration), 0.0) AS total_duration, count(*) AS n FROM u GROUP BY 1, 2
