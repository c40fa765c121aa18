-- Visit days per user and calendar month, and the fifteenth of them.
select
    user_id,
    date_trunc('month', visit_date)::date as visit_month,
    count(distinct visit_date) as visit_days,
    list_sort(list(distinct visit_date))[15] as active_since
from visits
where user_id is not null and visit_date is not null
group by 1, 2
