-- Share of each named feature in the user's day total (null when the total is 0).
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), g AS (SELECT id, CAST(end_use_date AS DATE) AS day, feature_name, coalesce(sum(usage_duration), 0.0) AS duration, count(*) AS n FROM u GROUP BY ALL), sh AS (SELECT id, day, feature_name, CASE WHEN tot <> 0 THEN duration / tot END AS share
     FROM (SELECT *, sum(duration) OVER (PARTITION BY id, day) AS tot FROM g) WHERE feature_name IS NOT NULL)
SELECT * FROM sh
