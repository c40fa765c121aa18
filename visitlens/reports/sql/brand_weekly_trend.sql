-- Gapless weekly visits per brand, against the mean of the eight weeks before.
with weekly as (
    select brand, date_trunc('week', visit_date)::date as visit_week, count(*) as n
    from visits_history
    where brand is not null and visit_date is not null
    group by all
),
calendar as (
    select
        brand,
        unnest(generate_series(min(visit_week), max(visit_week), interval 7 day))::date
            as visit_week
    from weekly
    group by brand
),
gapless as (
    select brand, visit_week, coalesce(n, 0) as visits
    from calendar
    left join weekly using (brand, visit_week)
)
select
    *,
    case when count(*) over earlier = 8 then avg(visits) over earlier end as trailing_average,
    coalesce(visits >= 10 and visits > 2 * trailing_average, false) as is_spike
from gapless
window earlier as (partition by brand order by visit_week rows between 8 preceding and 1 preceding)
