-- Monthly brand shares of 2019, with the counts that they come from.
with months as (
    select visit_month, count(*) as total from visits where year(visit_month) = 2019 group by all
)
select
    brand,
    visit_month,
    count(*) as visits,
    any_value(total) as total_monthly_visits,
    count(*) / any_value(total) as monthly_share_of_visit
from visits
join months using (visit_month)
group by all
order by 2, 5 desc, 1
