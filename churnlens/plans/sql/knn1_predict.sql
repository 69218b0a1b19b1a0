-- Brute-force nearest training neighbour of each hold-out row (ties to the smaller id).
WITH r AS (@eda_model_rows@),
long AS (SELECT id, label, part, unnest(x) AS v, unnest(range(len(x))) AS j FROM r),
q AS (SELECT * FROM long WHERE part = 'holdout'), tr AS (SELECT * FROM long WHERE part = 'train'),
lab AS (SELECT id, label FROM r WHERE part = 'train'),
d AS (SELECT q.id AS qid, tr.id AS nid, sum((q.v - tr.v) * (q.v - tr.v)) AS d2 FROM q JOIN tr USING (j) GROUP BY 1, 2),
rk AS (SELECT d.*, lab.label AS nlabel, row_number() OVER (PARTITION BY qid ORDER BY d2, nid) AS rn FROM d JOIN lab ON lab.id = d.nid)
SELECT r.id, r.label, rk.nid AS neighbour_id, rk.nlabel AS prediction
FROM r JOIN rk ON rk.qid = r.id AND rk.rn = 1 WHERE r.part = 'holdout'
