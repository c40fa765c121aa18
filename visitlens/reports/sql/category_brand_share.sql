-- Monthly shares of 2019 among burger brands, counting a visit once per brand record.
with category as (
    select brand, visit_month
    from visits
    join brands using (brand)
    where contains(flavor, 'Burger') and year(visit_month) = 2019
),
months as (select visit_month, count(*) as total from category group by all)
select
    brand,
    visit_month,
    count(*) as visits,
    any_value(total) as total_monthly_visits,
    count(*) / any_value(total) as monthly_share_of_visit
from category
join months using (visit_month)
group by all
order by 2, 5 desc, 1
