-- One profile for every user of the visit, reporting, phone, survey and answer tables.
with users as (
    select user_id from visits
    union select user_id from user_days_per_month
    union select user_id from user_devices
    union select user_id from surveys
    union select user_id from survey_responses
),
visiting as (
    select
        user_id,
        count(distinct visit_id) as visit_count,
        min(visit_date) as first_date,
        max(visit_date) as last_date
    from visits
    group by user_id
),
favourites as (
    select distinct on (user_id) user_id, brand as favourite_brand
    from visits
    where brand is not null
    group by user_id, brand
    order by count(distinct visit_id) desc, brand
),
versions as (
    select distinct on (user_id) user_id, sdk_version
    from visits
    where sdk_version is not null
    order by visit_date desc nulls last, sdk_version desc
),
reporting as (
    select user_id, count(distinct month(visit_month)) as months
    from user_days_per_month
    where days_data >= 15 and visit_month between date '2019-09-01' and date '2019-11-30'
    group by user_id
),
phones as (
    select distinct on (user_id) user_id, device_model
    from user_devices
    where device_model is not null
    order by first_seen_utc desc nulls last, device_model desc
),
surveying as (
    select
        user_id,
        count(distinct survey_id) as offered,
        count(distinct survey_id) filter (completed_timestamp_utc is not null) as completed
    from surveys
    group by user_id
),
genders as (
    select distinct on (user_id)
        user_id, if(answer_id in ('Female', 'Male'), answer_id, 'Other') as answer_group
    from survey_responses
    where question = 'What is your gender?' and answer_id is not null
    order by answered_timestamp_utc desc nulls last, answer_id
)
select
    user_id,
    coalesce(visit_count, 0) as visits,
    first_date,
    last_date,
    favourite_brand,
    sdk_version,
    coalesce(months, 0) as active_months,
    device_model,
    coalesce(offered, 0) as offered_surveys,
    coalesce(completed, 0) as completed_surveys,
    answer_group
from users
left join visiting using (user_id)
left join favourites using (user_id)
left join versions using (user_id)
left join reporting using (user_id)
left join phones using (user_id)
left join surveying using (user_id)
left join genders using (user_id)
where user_id is not null
