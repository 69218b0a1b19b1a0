-- Usage ids missing from the matching user export, with distinct row count and time span.
SELECT 'train' AS cohort, id, count(*) AS n_rows, min(end_use_date) AS first_use, max(end_use_date) AS last_use
FROM (SELECT DISTINCT * FROM train_usage) WHERE id NOT IN (SELECT id FROM train_users) GROUP BY id
UNION ALL
SELECT 'test', id, count(*), min(end_use_date), max(end_use_date)
FROM (SELECT DISTINCT * FROM test_usage) WHERE id NOT IN (SELECT id FROM test_users) GROUP BY id
