-- Subscribers who were silent for a week, and when they came back.
with s as (select distinct id, strptime(subscription_date, '%Y-%m-%d %H:%M:%S') as s from train_users
           where regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             and try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') is not null),
times as (select id, s as a from s union select id, end_use_date from s join train_usage using (id) where end_use_date > s),
pairs as (select id, a, lead(a) over (partition by id order by a) as b from times)
select id, a as last_active, a + interval 7 days as alert_at, b as returned_at from pairs
where a + interval 7 days <= (select max(end_use_date) from train_usage) and (b is null or b > a + interval 7 days)
