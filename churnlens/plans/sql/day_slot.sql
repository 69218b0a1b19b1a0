-- Active days 0..7 after the subscription day, with day 7 folded onto slot 6.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), tu AS (SELECT id, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)),
i AS (SELECT id, CAST(subscription_date AS DATE) AS sub_day FROM tu WHERE subscription_date IS NOT NULL),
days AS (SELECT DISTINCT id, CAST(end_use_date AS DATE) AS day FROM u),
s AS (SELECT d.id, d.day, CAST(datediff('day', i.sub_day, d.day) AS INTEGER) AS gap FROM days d JOIN i USING (id))
SELECT id, day, gap, CASE WHEN gap = 7 THEN 6 ELSE gap END AS slot FROM s WHERE gap BETWEEN 0 AND 7
