-- Brand shares of June to November 2019 among all users and among stable ones.
with recent as (
    select * replace (date_trunc('month', visit_date)::date as visit_month)
    from visits
    where visit_date between '2019-06-01' and '2019-11-30'
),
full_months as (
    select user_id from recent group by user_id, visit_month having count(distinct visit_date) >= 15
),
stable_users as (
    select user_id from recent group by all having count(distinct sdk_version) = 1
    intersect
    select user_id from full_months group by all having count(*) = 6
),
counts as (
    select brand, visit_month, count(*) as visits, count(s.user_id) as stable_visits
    from recent r
    left join stable_users s on s.user_id = r.user_id
    group by all
)
select
    *,
    visits / sum(visits) over same_month as visit_share,
    stable_visits / nullif(sum(stable_visits) over same_month, 0) as stable_share
from counts
window same_month as (partition by visit_month)
