-- Gaussian naive Bayes fitted on the train part, scored on the hold-out.
WITH r AS (@eda_model_rows@),
long AS (SELECT id, label, part, unnest(x) AS v, unnest(range(len(x))) AS j FROM r),
tr AS (SELECT * FROM long WHERE part = 'train'),
e AS (SELECT 1e-9 * max(s) AS eps FROM (SELECT j, var_pop(v) AS s FROM tr GROUP BY j)),
st AS (SELECT label AS c, j, avg(v) AS m, var_pop(v) + (SELECT eps FROM e) AS s FROM tr GROUP BY 1, 2),
pr AS (SELECT label AS c, ln(count(*) / (SELECT count(*) FROM r WHERE part = 'train')) AS lp
       FROM r WHERE part = 'train' GROUP BY 1),
sc AS (SELECT h.id, st.c, sum(-0.5 * ln(2 * pi() * st.s) - (h.v - st.m) * (h.v - st.m) / (2 * st.s)) AS ll
       FROM long h JOIN st USING (j) WHERE h.part = 'holdout' GROUP BY 1, 2),
t AS (SELECT sc.id, max(CASE WHEN sc.c = 0 THEN ll + lp END) AS s0, max(CASE WHEN sc.c = 1 THEN ll + lp END) AS s1
      FROM sc JOIN pr USING (c) GROUP BY 1)
SELECT r.id, r.label, CASE WHEN t.s1 > t.s0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction,
       CASE WHEN t.s0 - t.s1 > 700 THEN CAST(0 AS DOUBLE) ELSE 1.0 / (1.0 + exp(t.s0 - t.s1)) END AS p_churn
FROM r JOIN t USING (id) WHERE r.part = 'holdout'
