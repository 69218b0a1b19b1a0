-- Feature use of training and test users, side by side.
with train as (select distinct id, feature_name from train_usage where feature_name is not null),
test as (select distinct id, feature_name from test_usage where feature_name is not null),
counts as (
    select feature_name, coalesce(a.n, 0) as n_train_users, coalesce(b.n, 0) as n_test_users
    from (select feature_name, count(*) as n from train group by all) a
    full join (select feature_name, count(*) as n from test group by all) b using (feature_name)
),
shares as (
    select *, coalesce(n_train_users / nullif((select count(distinct id) from train), 0), 0) as train_share,
           coalesce(n_test_users / nullif((select count(distinct id) from test), 0), 0) as test_share
    from counts
)
select *, test_share - train_share as share_change, n_train_users > 0 as in_vocabulary from shares
