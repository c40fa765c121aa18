-- Per calendar month, the percentage of visits first loaded within 1, 3, 7 and 30 days.
with first_loads as (
    select distinct on (visit_id, visit_date)
        visit_date, timezone('UTC', loaded_utc)::date - visit_date as delay
    from visits
    where visit_date is not null
    order by loaded_utc
)
select
    date_trunc('month', visit_date)::date as visit_month,
    count(*) as visits,
    100 * count(*) filter (delay <= 1) / count(*) as loaded_by_day_1,
    100 * count(*) filter (delay <= 3) / count(*) as loaded_by_day_3,
    100 * count(*) filter (delay <= 7) / count(*) as loaded_by_day_7,
    100 * count(*) filter (delay <= 30) / count(*) as loaded_by_day_30,
    max(delay)::int as longest_delay_days
from first_loads
group by all
