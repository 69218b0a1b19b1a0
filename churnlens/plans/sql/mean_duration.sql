-- Mean non-null usage duration per user over distinct usage rows.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, avg(usage_duration) AS usage_duration FROM u GROUP BY id
