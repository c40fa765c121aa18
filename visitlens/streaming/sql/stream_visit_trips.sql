-- Each user's runs of visits that are at most 60 minutes apart.
with gaps as (
    select
        *,
        arrival_local - lag(arrival_local) over (partition by user_id order by arrival_local) as gap
    from visits
    where user_id is not null and arrival_local is not null
),
numbered as (
    select
        *,
        count(*) filter (gap > interval 60 minute)
            over (partition by user_id order by arrival_local) as trip
    from gaps
)
select
    user_id,
    min(arrival_local) as trip_start,
    max(arrival_local) as trip_end,
    count(distinct visit_id) as stops,
    count(distinct brand) as brand_count
from numbered
group by user_id, trip
