-- Food-service visits of users with 15 reported days in any month of September to November 2019.
with good_rows as (
    from user_days_per_month
    where days_data >= 15 and visit_month between '2019-09-01' and '2019-11-30'
)
from visits
semi join good_rows using (user_id)
semi join (from brands where vertical = 'Food Service') using (brand)
