-- Largest row count of a user on one day since subscription; smallest day on ties.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, replace(initial_device, 'UIDeviceKind', '') AS initial_device, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)),
d AS (SELECT u.id, CAST(floor((epoch_us(u.end_use_date) - epoch_us(tu.subscription_date) + 43200000000) / 86400000000.0) AS BIGINT) AS day_idx FROM u LEFT JOIN tu USING (id)),
c AS (SELECT id, day_idx, count(*) AS n FROM d WHERE day_idx IS NOT NULL GROUP BY id, day_idx),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, day_idx) AS rk FROM c)
SELECT id, n AS busiest_day_events, day_idx AS busiest_day_idx FROM r WHERE rk = 1
