-- Label of every id with training usage; null when the id has no user row.
WITH tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, replace(initial_device, 'UIDeviceKind', '') AS initial_device, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users))
SELECT i.id, CAST(tu.churned AS DOUBLE) AS churned
FROM (SELECT DISTINCT id FROM train_usage) i LEFT JOIN tu USING (id)
