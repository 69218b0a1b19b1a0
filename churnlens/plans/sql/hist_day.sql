-- Distinct training usage rows and non-null column counts per day of end_use_date.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT CAST(day(end_use_date) AS INTEGER) AS day, count(*) AS n_rows, count(feature_name) AS n_feature_name,
       count(usage_duration) AS n_usage_duration, count(accepted) AS n_accepted
FROM u GROUP BY 1
