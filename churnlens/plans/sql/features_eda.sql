-- Notebook feature table (train users): zero-filled counts over the training vocabulary,
-- mean acceptance, label, nearest-day install gap (0 when a date is missing).
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), tu AS (SELECT id, CASE WHEN regexp_full_match(installation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(installation_date, '%Y-%m-%d %H:%M:%S') END AS installation_date, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)), v AS (SELECT DISTINCT feature_name FROM train_usage WHERE feature_name IS NOT NULL),
ids AS (SELECT DISTINCT id FROM u WHERE feature_name IS NOT NULL),
c AS (SELECT id, feature_name, count(*) AS n FROM u WHERE feature_name IS NOT NULL GROUP BY 1, 2),
dense AS (SELECT ids.id, map_from_entries(list(struct_pack(k := v.feature_name, w := coalesce(c.n, 0)) ORDER BY v.feature_name)) AS feature_counts
          FROM ids CROSS JOIN v LEFT JOIN c ON c.id = ids.id AND c.feature_name = v.feature_name GROUP BY ids.id),
m AS (SELECT id, avg(accepted) AS accepted FROM u GROUP BY id)
SELECT dense.id, dense.feature_counts, m.accepted, CAST(tu.churned AS DOUBLE) AS churned,
       CASE WHEN tu.id IS NULL THEN NULL ELSE coalesce(CAST(floor((epoch_us(tu.subscription_date) - epoch_us(tu.installation_date) + 43200000000) / 86400000000.0) AS BIGINT), 0) END AS delta_date
FROM dense LEFT JOIN m USING (id) LEFT JOIN tu USING (id)
