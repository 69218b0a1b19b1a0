-- Notebook model rows: id, label, split part and the input array (counts in vocabulary order,
-- accepted, delta_date; nulls as 0).
SELECT id, churned AS label, CASE WHEN ('0x' || substr(md5('42-' || CAST(id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.2 THEN 'holdout' ELSE 'train' END AS part,
       list_concat(CAST(map_values(feature_counts) AS DOUBLE[]),
                   [CAST(coalesce(accepted, 0) AS DOUBLE), CAST(coalesce(delta_date, 0) AS DOUBLE)]) AS x
FROM (@features_eda@) WHERE churned IS NOT NULL
