-- Each user's runs of visit dates on one SDK version.
with days as (
    select user_id, visit_date, max(sdk_version) as sdk_version
    from visits
    where user_id is not null and visit_date is not null and sdk_version is not null
    group by all
),
numbered as (
    select
        *,
        row_number() over (partition by user_id order by visit_date)
            - row_number() over (partition by user_id, sdk_version order by visit_date) as run
    from days
),
runs as (
    select
        user_id,
        min(visit_date) as first_date,
        max(visit_date) as last_date,
        sdk_version,
        count(*) as visit_days
    from numbered
    group by user_id, sdk_version, run
)
select
    *,
    case sign(sdk_version::bigint - lag(sdk_version) over history)
        when 1 then 'upgrade' when -1 then 'rollback' else 'first'
    end as change_kind
from runs
window history as (partition by user_id order by first_date)
