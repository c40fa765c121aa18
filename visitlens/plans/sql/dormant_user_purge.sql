-- Per table, the rows and users that stay and go when users idle since June 2019 are erased.
with all_rows as (
    select 'raw_visits' as source_table, user_id, visit_id, null::bigint as survey_id,
        received_utc as stamp
    from raw_visits
    union all select 'filtered_visits', user_id, visit_id, null, received_utc from filtered_visits
    union all select 'visits', user_id, visit_id, null, loaded_utc from visits
    union all select 'visits_history', user_id, visit_id, null, null from visits_history
    union all select 'user_days_per_month', user_id, null, null, null from user_days_per_month
    union all select 'user_devices', user_id, null, null, first_seen_utc from user_devices
    union all select 'surveys', user_id, null, survey_id, offered_timestamp_utc from surveys
    union all
    select 'survey_responses', user_id, null, survey_id, answered_timestamp_utc from survey_responses
),
of_dormant as (
    from all_rows
    where user_id is not null
    qualify count(*) filter (stamp >= timestamptz '2019-06-01 00:00:00+00')
        over (partition by user_id) = 0
),
judged as (
    select source_table, user_id, coalesce(
        user_id in (select user_id from of_dormant)
        or user_id is null and visit_id in (select visit_id from of_dormant)
        or user_id is null and survey_id in (select survey_id from of_dormant),
        false
    ) as goes
    from all_rows
)
select
    source_table,
    count(*) filter (not goes) as kept_rows,
    count(*) filter (goes) as purged_rows,
    count(distinct user_id) filter (not goes) as kept_users,
    count(distinct user_id) filter (goes) as purged_users
from unnest([
    'raw_visits', 'filtered_visits', 'visits', 'visits_history', 'user_days_per_month',
    'user_devices', 'surveys', 'survey_responses'
]) as listed(source_table)
left join judged using (source_table)
group by source_table
