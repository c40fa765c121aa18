-- Each brand's fraction of the visits stored under each month of 2019.
with months as (
    select visit_month, count(*) as total from visits where year(visit_month) = 2019 group by all
)
select brand, visit_month, count(*) / any_value(total) as monthly_share_of_visit
from visits
join months using (visit_month)
group by all
order by 2, 3 desc, 1
