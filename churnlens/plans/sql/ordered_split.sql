-- Image users in id order; the first floor(0.8 n) are the training part.
WITH img AS (SELECT DISTINCT id FROM train_users
             WHERE CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND id IN (SELECT id FROM train_usage)),
o AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM img)
SELECT id, pos, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'validation' END AS part FROM o
