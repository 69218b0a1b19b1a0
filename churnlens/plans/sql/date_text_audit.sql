-- Valid, null, empty and unparseable date texts per export and column.
WITH r AS (
  SELECT 'train' AS cohort, installation_date, subscription_date FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)
  UNION ALL
  SELECT 'test', installation_date, subscription_date FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device FROM test_users)),
s AS (SELECT cohort, 'installation_date' AS column_name, installation_date AS t FROM r
      UNION ALL SELECT cohort, 'subscription_date', subscription_date FROM r),
k AS (SELECT cohort, column_name,
        CASE WHEN t IS NULL THEN 'null' WHEN t = '' THEN 'empty'
             WHEN CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END IS NOT NULL THEN 'valid' ELSE 'bad' END AS kind FROM s)
SELECT cohort, column_name, count(*) FILTER (WHERE kind = 'valid') AS n_valid,
       count(*) FILTER (WHERE kind = 'null') AS n_null, count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'bad') AS n_bad
FROM k GROUP BY 1, 2
