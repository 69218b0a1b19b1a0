-- Churn rate of each feature's labelled users and its ratio to the overall labelled churn rate.
WITH tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, replace(initial_device, 'UIDeviceKind', '') AS initial_device, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)),
lab AS (SELECT DISTINCT id FROM train_usage),
base AS (SELECT avg(CASE WHEN churned = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS r FROM lab JOIN tu USING (id)),
p AS (SELECT DISTINCT id, feature_name FROM train_usage WHERE feature_name IS NOT NULL),
f AS (SELECT feature_name, count(*) AS n_users, count(*) FILTER (WHERE churned = 1) AS n_churned
      FROM p JOIN tu USING (id) GROUP BY 1)
SELECT feature_name, n_users, n_churned, n_churned / n_users AS churn_rate,
       CASE WHEN base.r = 0 THEN NULL ELSE (n_churned / n_users) / base.r END AS lift
FROM f, base
