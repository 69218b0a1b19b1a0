-- Weekly subscription cohorts: subscribers whose week is observed, and those active in it.
WITH s AS (SELECT DISTINCT id, try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') AS s FROM train_users
           WHERE regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
     w AS (SELECT id, s, k.k FROM s, range(600) k(k)
           WHERE s + to_days(CAST(7 * (k.k + 1) AS INTEGER)) <= (SELECT max(end_use_date) FROM train_usage)),
     a AS (SELECT DISTINCT w.id, w.k FROM w JOIN train_usage u ON u.id = w.id
           AND u.end_use_date >= s + to_days(CAST(7 * k AS INTEGER)) AND u.end_use_date < s + to_days(CAST(7 * (k + 1) AS INTEGER)))
SELECT CAST(date_trunc('week', s) AS DATE) AS cohort_week, w.k AS week_no, count(*) AS n_observed,
       count(a.id) AS n_active, count(a.id) / count(*) AS retention
FROM w LEFT JOIN a ON a.id = w.id AND a.k = w.k GROUP BY 1, 2
