-- Mean share of use per hour of the day for churned and kept users.
WITH u AS (SELECT DISTINCT * FROM train_usage),
     n AS (SELECT id, count(*) AS n FROM u WHERE id IN (SELECT id FROM train_users) GROUP BY id),
     g AS (SELECT n.id, n.n, h.h FROM n, range(24) h(h)),
     s AS (SELECT g.id, g.h, (SELECT count(*) FROM u WHERE u.id = g.id AND hour(u.end_use_date) = g.h) / g.n AS share FROM g)
SELECT churned, CAST(h AS INTEGER) AS hour, count(*) AS n_users, avg(share) AS mean_share
FROM s JOIN (SELECT DISTINCT id, churned FROM train_users) USING (id) GROUP BY 1, 2
