-- Stops and late stops per UTC day of receipt, outcome and filter rule.
with stops as (
    select *, 'registered' as outcome from raw_visits
    union all by name
    select *, 'rejected' as outcome from filtered_visits
),
dated as (select *, timezone('UTC', received_utc)::date as received_date from stops)
select
    received_date,
    outcome,
    filtered_rule,
    count(*) as visit_count,
    count(*) filter (received_date - arrival_local::date > 2) as late_count
from dated
group by all
