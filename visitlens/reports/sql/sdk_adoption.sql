-- Traffic share and visits per user-day of each SDK version, by month and platform.
with versions as (
    select
        date_trunc('month', visit_date)::date as visit_month,
        platform,
        sdk_version,
        count(*) as visits,
        count(distinct user_id) as users,
        count(distinct (user_id, visit_date)) as user_days
    from visits
    where user_id is not null and visit_date is not null and sdk_version is not null
    group by 1, 2, 3
)
select
    * exclude (user_days),
    visits / sum(visits) over rivals as visit_share,
    visits / user_days as visits_per_user_day,
    sdk_version = max(sdk_version) over rivals as is_highest
from versions
window rivals as (partition by visit_month, platform)
