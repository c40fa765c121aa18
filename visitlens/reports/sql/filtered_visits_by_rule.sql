-- Rejected stops per month of local arrival and rule, December 2018 to November 2019.
select
    date_trunc('month', arrival_local)::date as visit_month,
    filtered_rule,
    count(*) as visit_count
from filtered_visits
where arrival_local::date between '2018-12-01' and '2019-11-30'
group by all
order by all
