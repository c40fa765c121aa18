-- Each brand's monthly visitors by where they came from, and last month's by where they went.
with seen as (
    select distinct brand, user_id, date_trunc('month', visit_date)::date as visit_month
    from visits
    where user_id is not null and brand is not null and visit_date is not null
),
present as (select *, min(visit_month) over (partition by brand, user_id) as first_month from seen),
expected as (
    select brand, user_id, (visit_month + interval 1 month)::date as visit_month, true as was_there
    from seen
),
observed as (
    select distinct user_id, date_trunc('month', visit_month)::date as visit_month, true as reported
    from user_days_per_month
    where days_data >= 15
)
select
    brand,
    visit_month,
    count(first_month) as visitors,
    count(*) filter (first_month = visit_month) as new_visitors,
    count(first_month) filter (was_there) as retained_visitors,
    visitors - new_visitors - retained_visitors as returning_visitors,
    count(*) filter (first_month is null and reported) as lapsed_visitors,
    count(*) filter (first_month is null and reported is null) as unobserved_visitors
from present
full join expected using (brand, user_id, visit_month)
left join observed using (user_id, visit_month)
where visit_month < date '2019-12-01'
group by brand, visit_month
