-- Apps and days of the month, ranked by food-service visits of September to November 2019.
with app_days as (
    select app_id, day(visit_date)::int as date, count(*) as total_visits
    from visits
    join brands using (brand)
    where vertical = 'Food Service' and visit_date between '2019-09-01' and '2019-11-30'
    group by all
)
select *, (rank() over (order by total_visits desc))::int as app_rank
from app_days
