-- Daily visits to the watched brand by its own frequent visitors.
with watched as (from visits where brand = '7-Eleven'),
busy_months as (select user_id, visit_month from watched group by all having count(*) > 2)
select visit_date, count(*) as seven_eleven_daily_visits
from watched
semi join busy_months using (user_id)
group by all
order by all
