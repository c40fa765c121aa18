-- Daily visits to all brands by the watched brand's frequent visitors.
with busy_months as (
    select user_id, visit_month from visits group by all having count_if(brand = '7-Eleven') > 2
)
select visit_date, count(*) as seven_eleven_daily_visits
from visits
semi join busy_months using (user_id)
group by all
order by all
