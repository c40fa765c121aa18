-- Per brand and hour of the week: distinct users, time present and the largest crowd.
with current_rows as (
    select distinct on (visit_id) user_id, brand, arrival_local, dwell_seconds
    from raw_visits
    order by received_utc desc, dwell_seconds desc nulls last, brand desc nulls last,
        user_id desc nulls last, arrival_local desc nulls last
),
stays as (
    select *, arrival_local + to_seconds(dwell_seconds) as departure
    from current_rows
    where user_id is not null and brand is not null and arrival_local is not null
        and dwell_seconds between 1 and 86400
),
pieces as (
    select user_id, brand, slot,
        greatest(arrival_local, slot) as since, least(departure, slot + interval 1 hour) as til
    from stays,
        unnest(range(date_trunc('hour', arrival_local), departure, interval 1 hour)) as hours(slot)
),
-- Between two neighbouring edges of a brand's hour, the same people are present.
stretches as (
    select brand, slot, edge, lead(edge) over (partition by brand, slot order by edge) as next_edge
    from (select distinct brand, slot, unnest([since, til]) as edge from pieces)
),
present as (
    select distinct brand, slot, edge, next_edge, user_id
    from stretches
    join pieces using (brand, slot)
    where since <= edge and edge < til
)
select
    brand,
    isodow(slot)::int as day_of_week,
    hour(slot)::int as hour_of_day,
    count(distinct user_id) as visitors,
    sum(epoch_us(next_edge) - epoch_us(edge)) / 1e6 as presence_seconds,
    max(crowd) as peak_visitors
from (select *, count(*) over (partition by brand, edge) as crowd from present)
group by all
