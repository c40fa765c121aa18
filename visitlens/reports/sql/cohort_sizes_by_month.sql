-- The four cohort sizes at the start of each month from August 2016 to December 2019.
with calendar as (
    select unnest(generate_series(date '2016-08-01', date '2019-12-01', interval 1 month))::date
        as as_of_month
),
reporters as (
    select as_of_month, user_id, count(distinct month(visit_month)) as good_months
    from calendar
    join user_days_per_month
        on visit_month >= as_of_month - interval 3 month and visit_month < as_of_month
    where user_id is not null and days_data >= 15
    group by all
),
looked_back as (
    from calendar
    join visits on visit_date >= as_of_month - interval 6 month and visit_date < as_of_month
    where user_id is not null
),
one_version as (
    select as_of_month, user_id from looked_back group by all having count(distinct sdk_version) = 1
),
full_months as (
    select as_of_month, user_id
    from looked_back
    group by as_of_month, user_id, month(visit_date)
    having count(distinct visit_date) >= 15
),
steady as (
    select as_of_month, user_id from full_months group by all having count(*) = 6
    intersect
    from one_version
)
select
    as_of_month,
    (select count(*) from reporters where as_of_month = c.as_of_month) as any_month_users,
    (select count(*) from reporters where as_of_month = c.as_of_month and good_months = 3)
        as every_month_users,
    (select count(*) from one_version where as_of_month = c.as_of_month) as single_sdk_users,
    (select count(*) from steady where as_of_month = c.as_of_month) as stable_users
from calendar c
