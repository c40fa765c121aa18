-- Each month's stops by outcome, and where else its registered ids occur.
with stops as (
    select shard_month, visit_id as registered_id from raw_visits
    union all
    select shard_month, null from filtered_visits
)
select
    shard_month,
    count(*) as total_visits,
    count(registered_id) as registered_visits,
    count(*) - count(registered_id) as rejected_visits,
    100 * count(registered_id) / count(*) as registered_percentage,
    count(distinct registered_id) as registered_ids,
    count(distinct rejected.visit_id) as also_rejected_ids,
    count(distinct clean.visit_id) as clean_ids
from stops
left join (select distinct visit_id from filtered_visits) rejected
    on rejected.visit_id = registered_id
left join (select distinct visit_id from visits) clean on clean.visit_id = registered_id
group by all
