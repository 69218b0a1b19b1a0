-- Distinct calendar days of use per user.
SELECT id, count(DISTINCT CAST(end_use_date AS DATE)) AS active_days,
       min(CAST(end_use_date AS DATE)) AS first_day, max(CAST(end_use_date AS DATE)) AS last_day
FROM train_usage GROUP BY id
