-- Training vocabulary ranked by first use, ties by code-point order.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), voc AS (SELECT feature_name, first_seen, CAST(row_number() OVER (ORDER BY first_seen, feature_name) - 1 AS INTEGER) AS feature_ord, n_rows
     FROM (SELECT feature_name, min(end_use_date) AS first_seen, count(*) AS n_rows FROM u WHERE feature_name IS NOT NULL GROUP BY 1))
SELECT * FROM voc
