-- Food-service visits of 2017 per month number and platform, once per brand record.
select month(visit_date)::int as month, platform, count(*) as total_visits
from visits
join brands using (brand)
where vertical = 'Food Service' and year(visit_date) = 2017
group by all
order by all
