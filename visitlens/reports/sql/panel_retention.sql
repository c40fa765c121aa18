-- The users of each joining month who are seen each number of months later.
with joined as (
    select user_id, date_trunc('month', min(visit_date))::date as cohort_month
    from visits
    where user_id is not null and visit_date is not null
    group by all
),
cohorts as (select *, count(*) over (partition by cohort_month) as cohort_users from joined)
select
    cohort_month,
    date_diff('month', cohort_month, visit_date)::int as months_since,
    cohort_users,
    count(distinct user_id) as retained_users,
    count(distinct user_id) / cohort_users as retention
from visits
join cohorts using (user_id)
where visit_date is not null
group by 1, 2, 3
