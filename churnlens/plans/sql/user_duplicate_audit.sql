-- Ids with two or more export rows, with row count and distinct versions ignoring row_no.
SELECT 'train' AS cohort, id, count(*) AS n_rows,
       count(DISTINCT struct_pack(a := installation_date, b := subscription_date, c := initial_device, d := churned)) AS n_versions
FROM train_users GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'test', id, count(*),
       count(DISTINCT struct_pack(a := installation_date, b := subscription_date, c := initial_device))
FROM test_users GROUP BY id HAVING count(*) >= 2
