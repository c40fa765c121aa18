-- All visits of users with three rows of 15 reported days in September to November 2019.
with cohort as (
    select user_id
    from user_days_per_month
    where days_data >= 15 and visit_month between '2019-09-01' and '2019-11-30'
    group by all
    having count(*) >= 3
)
from visits
semi join cohort using (user_id)
