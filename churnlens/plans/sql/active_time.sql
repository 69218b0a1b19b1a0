-- Time-of-day text of every distinct usage row.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, end_use_date, strftime(end_use_date, '%H:%M:%S.%f') AS active_time FROM u
