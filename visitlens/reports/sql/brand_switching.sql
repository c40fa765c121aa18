-- Moves from each limited-service brand to the next one that the user visits.
with stops as (
    select distinct user_id, arrival_local, visit_id, brand
    from visits
    join brands using (brand)
    where market = 'LSR' and user_id is not null and arrival_local is not null
),
steps as (
    select
        brand as from_brand,
        lead(brand) over (partition by user_id order by arrival_local, visit_id, brand) as to_brand
    from stops
),
counted as (select *, count(*) as moves from steps where to_brand is not null group by all)
select *, moves / sum(moves) over (partition by from_brand) as move_share
from counted
