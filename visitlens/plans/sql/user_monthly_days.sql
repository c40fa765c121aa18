-- Days with a visit per user and calendar month; undated visits make one day of a null month.
select
    user_id,
    date_trunc('month', visit_date)::date as visit_month,
    len(list(distinct visit_date)) as monthly_visits
from visits
group by 1, 2
