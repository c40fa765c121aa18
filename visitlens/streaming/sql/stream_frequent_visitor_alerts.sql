-- The user months with more than two distinct visits to the watched brand.
select user_id, visit_month, brand
from visits
where brand = '7-Eleven' and user_id is not null and visit_month is not null
group by all
having count(distinct visit_id) > 2
