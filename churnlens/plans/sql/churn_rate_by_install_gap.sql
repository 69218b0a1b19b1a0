-- Churn rate per install-to-subscription gap in 30-day months; null gaps form one group.
WITH tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, replace(initial_device, 'UIDeviceKind', '') AS initial_device, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users))
SELECT CAST(floor(CAST(floor((epoch_us(subscription_date) - epoch_us(installation_date) + 43200000000) / 86400000000.0) AS BIGINT) / 30.0) AS BIGINT) AS months,
       count(*) AS n_users, count(*) FILTER (WHERE churned = 1) AS n_churned,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM tu GROUP BY 1
