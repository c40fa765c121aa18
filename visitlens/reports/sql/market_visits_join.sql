-- Visits per limited-service brand, once per brand record.
select brand, count(*) as visits
from visits
join (from brands where market = 'LSR') using (brand)
group by all
order by all
