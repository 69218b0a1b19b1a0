-- Sets of features that at least 30 % of the users have all used.
with recursive used as (select distinct id, feature_name as name from train_usage
                        where feature_name is not null and id in (select id from train_users)),
users as (select distinct id, churned from train_users where id in (select id from used)),
size as (select count(*) as n, sum(churned) as churned from users),
names as (select name, list(id) as ids from used group by name having count(*) * 100 >= 30 * (select n from size)),
sets as (select [name] as features, ids from names
         union all
         select list_append(features, name), list_intersect(sets.ids, names.ids) from sets join names on name > features[-1]
         where len(list_intersect(sets.ids, names.ids)) * 100 >= 30 * (select n from size)),
counted as (select features, count(*) as n, sum(churned)::bigint as churned
            from (select features, unnest(ids) as id from sets where len(features) > 1) join users using (id) group by features)
select features, c.n, c.n / s.n, c.churned, c.churned / c.n, (c.churned / c.n) / nullif(s.churned / s.n, 0) from counted c, size s
