-- User months whose reported days are missing, too low or too high.
with seen as (
    select
        user_id,
        date_trunc('month', visit_date)::date as month,
        count(distinct visit_date) as days
    from visits
    group by all
),
told as (
    select user_id, date_trunc('month', visit_month)::date as month, max(days_data) as reported_days
    from user_days_per_month
    group by all
)
select
    user_id,
    month as visit_month,
    coalesce(days, 0) as observed_days,
    reported_days,
    case
        when reported_days is null then 'missing'
        when reported_days < observed_days then 'too_low'
        when reported_days > day(last_day(month)) then 'too_high'
    end as issue
from seen
full join told using (user_id, month)
where user_id is not null and month is not null and issue is not null
