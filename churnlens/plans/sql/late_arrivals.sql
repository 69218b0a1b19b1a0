-- Arrival lag statistics per arrival day.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage),
l AS (SELECT CAST(logged_at AS DATE) AS arrival_day, epoch_us(logged_at) - epoch_us(end_use_date) AS lag FROM u)
SELECT arrival_day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE lag > 86400000000) AS n_late_1d,
       CAST(floor(max(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY arrival_day
