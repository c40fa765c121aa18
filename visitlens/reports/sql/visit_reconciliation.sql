-- All stops delivered in May 2017, and the registered ones among them.
with stops as (
    select shard_month, true as is_registered from raw_visits
    union all
    select shard_month, false from filtered_visits
)
select count(*) as total_visits, count(*) filter (is_registered) as registered_visits
from stops
where shard_month = date '2017-05-01'
