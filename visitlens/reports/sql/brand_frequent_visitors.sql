-- Per brand and stored month, the users with more than two visits and their part of the traffic.
with marked as (
    select *, count(*) over (partition by brand, visit_month, user_id) > 2 as is_frequent
    from visits
    where user_id is not null and brand is not null and visit_month is not null
)
select
    brand,
    visit_month,
    count(distinct user_id) as visitors,
    count(*) as visits,
    count(distinct user_id) filter (is_frequent) as frequent_visitors,
    count(*) filter (is_frequent) as frequent_visits,
    avg(is_frequent::int) as frequent_share
from marked
group by all
