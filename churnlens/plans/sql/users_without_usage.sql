-- Users that never occur in the matching usage log.
SELECT DISTINCT 'train' AS cohort, id, churned FROM train_users WHERE id NOT IN (SELECT id FROM train_usage)
UNION ALL
SELECT DISTINCT 'test', id, CAST(NULL AS INTEGER) FROM test_users WHERE id NOT IN (SELECT id FROM test_usage)
