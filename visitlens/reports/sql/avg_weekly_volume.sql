-- One brand's visits in 2017, divided by the weeks in which it had any.
select count(*) / nullif(count(distinct visit_week), 0) as average_weekly_volume
from visits
where brand = 'Wendy''s' and year(visit_week) = 2017
