-- Duration per user, day and named feature.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, CAST(end_use_date AS DATE) AS day, feature_name, coalesce(sum(usage_duration), 0.0) AS duration
FROM u WHERE feature_name IS NOT NULL GROUP BY 1, 2, 3
