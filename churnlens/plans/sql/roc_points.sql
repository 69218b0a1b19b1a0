-- ROC points of the five-neighbour score: one per distinct score, plus +infinity.
WITH p AS (@knn5_predict@),
g AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM p GROUP BY 1),
a AS (SELECT *, coalesce(sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
             coalesce(sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_above,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
SELECT t AS threshold, CASE WHEN P = 0 THEN 0.0 ELSE (pos_above + pos) / P END AS tpr,
       CASE WHEN N = 0 THEN 0.0 ELSE (neg_above + neg) / N END AS fpr FROM a
UNION ALL SELECT CAST('infinity' AS DOUBLE), 0.0, 0.0
