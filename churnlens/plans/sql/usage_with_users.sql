-- Distinct usage rows with the typed attributes of their user.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, replace(initial_device, 'UIDeviceKind', '') AS initial_device, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users))
SELECT u.id, u.feature_name, u.usage_duration, u.end_use_date, u.accepted,
       tu.installation_date, tu.subscription_date, tu.initial_device, tu.churned
FROM u LEFT JOIN tu USING (id)
