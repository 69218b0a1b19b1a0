-- Mean of non-null accepted values per user over distinct usage rows.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage)
SELECT id, avg(accepted) AS accepted, count(accepted) AS n_rated FROM u GROUP BY id
