-- Apps ranked by food-service visits per day over the 91 days of September to November 2019.
select
    app_id,
    count(*) / 91 as avg_daily_visits,
    (rank() over (order by count(*) desc))::int as app_rank
from visits v
semi join brands b on b.brand = v.brand and b.vertical = 'Food Service'
where visit_date between '2019-09-01' and '2019-11-30'
group by app_id
