-- SDK versions and stored months of June to November 2019, for users who ever had 16 visit days.
with busy_months as (
    select user_id, date_trunc('month', visit_date) as month
    from visits
    group by all
    having count(distinct visit_date) > 15
)
select distinct user_id, sdk_version, visit_month
from visits
semi join busy_months using (user_id)
where sdk_version is not null and visit_date between '2019-06-01' and '2019-11-30'
