-- All food-service visits stored under January 2018, with brand details.
select v.*, b.* exclude (brand)
from visits v
join brands b on b.brand = v.brand and b.vertical = 'Food Service'
where v.visit_month = date '2018-01-01'
