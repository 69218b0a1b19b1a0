-- Sessions of each id: a pause of more than 30 minutes starts a new one.
with u as (select distinct * from train_usage),
marked as (select *, case when end_use_date - lag(end_use_date) over (partition by id order by end_use_date) <= interval 30 minutes
                          then 0 else 1 end as opens from u),
numbered as (select *, sum(opens) over (partition by id order by end_use_date)::bigint as session_no from marked)
select id, session_no, min(end_use_date) as started, max(end_use_date) as ended, count(*) as n_uses,
       count(distinct feature_name) as n_features, count(*) filter (accepted = 1) as n_accepted,
       coalesce(sum(usage_duration), 0) as total_duration
from numbered group by id, session_no
