-- Churn of test users from the order in which they use features.
with names as (select distinct feature_name from train_usage where feature_name is not null),
train_rows as (select distinct * from train_usage where feature_name is not null),
test_rows as (select distinct * from test_usage where feature_name in (from names)),
labels as (select distinct id, churned from train_users where id in (select id from train_rows)),
train_pairs as (
    select churned, a, b, count(*) as n
    from (select id, lag(feature_name) over w as a, feature_name as b from train_rows
          window w as (partition by id order by end_use_date, logged_at, feature_name)) join labels using (id)
    where a is not null group by all
),
starts as (select churned, a, sum(n) as n from train_pairs group by all),
test_pairs as (
    select id, a, b, count(*) as n
    from (select id, lag(feature_name) over w as a, feature_name as b from test_rows
          window w as (partition by id order by end_use_date, logged_at, feature_name))
    where a is not null group by all
),
classes as (select churned, ln(count(*) / (select count(*) from labels)) as prior from labels group by churned),
scores as (
    select t.id, c.churned,
           sum(t.n * (ln(coalesce(p.n, 0) + 1) - ln(coalesce(s.n, 0) + (select count(*) from names)))) as s, sum(t.n)::bigint as n
    from test_pairs t cross join classes c
    left join train_pairs p on p.churned = c.churned and p.a = t.a and p.b = t.b
    left join starts s on s.churned = c.churned and s.a = t.a
    group by all
),
both_classes as (
    select u.id, coalesce(max(n), 0) as n_pairs,
           sum(case when c.churned = 0 then prior + coalesce(s, 0) end) as s0,
           sum(case when c.churned = 1 then prior + coalesce(s, 0) end) as s1
    from (select distinct id from test_usage where feature_name is not null) u cross join classes c
    left join scores on scores.id = u.id and scores.churned = c.churned
    group by u.id
)
select id, n_pairs, case when s0 - s1 > 700 then 0.0 else 1 / (1 + exp(s0 - s1)) end as p_churn, (s1 > s0)::int as churned
from both_classes
