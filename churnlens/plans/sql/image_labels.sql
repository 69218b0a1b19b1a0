-- Churn label of every image user.
WITH tu AS (SELECT id, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)), img AS (SELECT id, CAST(subscription_date AS DATE) AS sub_day FROM tu WHERE subscription_date IS NOT NULL AND id IN (SELECT id FROM train_usage))
SELECT img.id, CAST(tu.churned AS INTEGER) AS churned FROM img JOIN tu USING (id)
