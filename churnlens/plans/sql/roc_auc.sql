-- Share of correctly ordered (positive, negative) pairs by five-neighbour score, ties half.
WITH p AS (@knn5_predict@),
g AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM p GROUP BY 1),
a AS (SELECT *, coalesce(sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
             coalesce(sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_above,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
SELECT CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
            ELSE sum(pos * ((N - neg_above - neg) + 0.5 * neg)) / (max(P) * max(N)) END AS auc FROM a
