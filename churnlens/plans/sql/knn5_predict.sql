-- Brute-force five-nearest-neighbour vote of each hold-out row.
WITH r AS (@eda_model_rows@),
long AS (SELECT id, label, part, unnest(x) AS v, unnest(range(len(x))) AS j FROM r),
q AS (SELECT * FROM long WHERE part = 'holdout'), tr AS (SELECT * FROM long WHERE part = 'train'),
lab AS (SELECT id, label FROM r WHERE part = 'train'),
d AS (SELECT q.id AS qid, tr.id AS nid, sum((q.v - tr.v) * (q.v - tr.v)) AS d2 FROM q JOIN tr USING (j) GROUP BY 1, 2),
rk AS (SELECT d.*, lab.label AS nlabel, row_number() OVER (PARTITION BY qid ORDER BY d2, nid) AS rn FROM d JOIN lab ON lab.id = d.nid),
v AS (SELECT qid, avg(CASE WHEN nlabel = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS score FROM rk WHERE rn <= 5 GROUP BY qid)
SELECT r.id, r.label, v.score, CASE WHEN v.score > 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction
FROM r JOIN v ON v.qid = r.id WHERE r.part = 'holdout'
