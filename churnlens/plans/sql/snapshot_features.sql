-- What was known of each subscriber 7, 14 and 21 days after subscribing.
with s as (select distinct id, churned, strptime(subscription_date, '%Y-%m-%d %H:%M:%S') as s from train_users
           where regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             and try_strptime(subscription_date, '%Y-%m-%d %H:%M:%S') is not null),
c as (select id, churned, d::int as snapshot_day, s + to_days(d::int) as cutoff from s, unnest([7, 14, 21]) as t(d)
      where s + to_days(d::int) <= (select max(logged_at) from train_usage)),
u as (select c.id, snapshot_day, u.* exclude (id) from c join (select distinct * from train_usage) u
      on u.id = c.id and end_use_date < cutoff and logged_at < cutoff),
names as (select id, snapshot_day, map_from_entries(list((feature_name, n))) as feature_counts
          from (select id, snapshot_day, feature_name, count(*) as n from u where feature_name is not null group by all) group by all),
totals as (select id, snapshot_day, count(*) as n_uses, count(distinct end_use_date::date) as active_days, avg(accepted) as accepted,
                  avg(usage_duration) as usage_duration, max(end_use_date) as last from u group by all)
select id, snapshot_day, cutoff, coalesce(n_uses, 0), coalesce(feature_counts, map()), coalesce(active_days, 0), accepted,
       usage_duration, (epoch_us(cutoff) - epoch_us(last)) // 86400000000, churned
from c left join totals using (id, snapshot_day) left join names using (id, snapshot_day)
