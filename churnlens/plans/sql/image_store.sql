-- Flat 300-element image vectors, element 10 x slot + feature_ord.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), tu AS (SELECT id, CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') END AS subscription_date, churned FROM (SELECT DISTINCT id, installation_date, subscription_date, initial_device, churned FROM train_users)), g AS (SELECT id, CAST(end_use_date AS DATE) AS day, feature_name, coalesce(sum(usage_duration), 0.0) AS duration, count(*) AS n FROM u GROUP BY ALL), sh AS (SELECT id, day, feature_name, CASE WHEN tot <> 0 THEN duration / tot END AS share
     FROM (SELECT *, sum(duration) OVER (PARTITION BY id, day) AS tot FROM g) WHERE feature_name IS NOT NULL), voc AS (SELECT feature_name, first_seen, CAST(row_number() OVER (ORDER BY first_seen, feature_name) - 1 AS INTEGER) AS feature_ord, n_rows
     FROM (SELECT feature_name, min(end_use_date) AS first_seen, count(*) AS n_rows FROM u WHERE feature_name IS NOT NULL GROUP BY 1)), img AS (SELECT id, CAST(subscription_date AS DATE) AS sub_day FROM tu WHERE subscription_date IS NOT NULL AND id IN (SELECT id FROM train_usage)), days AS (SELECT DISTINCT id, CAST(end_use_date AS DATE) AS day FROM u),
slots AS (SELECT * FROM (SELECT d.id, d.day, CAST(datediff('day', i.sub_day, d.day) AS INTEGER) AS gap FROM days d JOIN img i USING (id)) WHERE gap BETWEEN 0 AND 7), win AS (SELECT id, CASE WHEN gap = 7 THEN 6 ELSE gap END AS slot, max(day) AS day FROM slots GROUP BY 1, 2),
cells AS (SELECT w.id, w.slot, voc.feature_ord, CAST(coalesce(floor(sh.share * 255), 0) AS BIGINT) AS intensity
          FROM win w JOIN sh USING (id, day) JOIN voc USING (feature_name)),
grid AS (SELECT img.id, CAST(s.slot AS INTEGER) AS slot, CAST(f.o AS INTEGER) AS feature_ord FROM img, range(0, 30) s(slot), range(0, 10) f(o)),
image AS (SELECT grid.id, grid.slot, grid.feature_ord, coalesce(cells.intensity, 0) AS intensity
          FROM grid LEFT JOIN cells USING (id, slot, feature_ord))
SELECT id, list(CAST(intensity AS INTEGER) ORDER BY slot, feature_ord) AS vec FROM image GROUP BY id
