-- Visits per limited-service brand, each counted once.
select brand, count(*) as visits
from visits
semi join (from brands where market = 'LSR') using (brand)
group by all
order by all
