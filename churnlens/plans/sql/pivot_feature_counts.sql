-- Zero-filled (user, feature) counts over the whole vocabulary.
WITH u AS (SELECT DISTINCT id, feature_name, usage_duration, end_use_date, accepted, logged_at FROM train_usage), v AS (SELECT DISTINCT feature_name FROM u WHERE feature_name IS NOT NULL),
ids AS (SELECT DISTINCT id FROM u WHERE feature_name IS NOT NULL),
c AS (SELECT id, feature_name, count(*) AS n FROM u WHERE feature_name IS NOT NULL GROUP BY 1, 2)
SELECT ids.id, v.feature_name, coalesce(c.n, 0) AS n
FROM ids CROSS JOIN v LEFT JOIN c ON c.id = ids.id AND c.feature_name = v.feature_name
