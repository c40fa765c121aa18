-- All visits of users who have a month with more than two visits to the watched brand.
with busy_months as (
    select user_id, visit_month from visits group by all having count_if(brand = '7-Eleven') > 2
)
from visits
semi join busy_months using (user_id)
