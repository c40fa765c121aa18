-- Users with one SDK version and 15 visit days in each month of June to November 2019.
with recent as (
    select *, count(distinct visit_date) over (partition by user_id, month(visit_date)) as days
    from visits
    where user_id is not null and visit_date between '2019-06-01' and '2019-11-30'
)
select user_id, any_value(sdk_version) as sdk_version
from recent
group by user_id
having count(distinct sdk_version) = 1 and count(distinct month(visit_date)) = 6 and min(days) >= 15
