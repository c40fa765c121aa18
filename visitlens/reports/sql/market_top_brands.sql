-- The brands ranked fifth or better in each market and stored month.
with standings as (
    select market, visit_month, brand, count(*) as visits, count(distinct user_id) as visitors
    from visits
    join (select distinct brand, market from brands) using (brand)
    where market is not null and visit_month is not null
    group by all
)
select
    *,
    visits / sum(visits) over (partition by market, visit_month) as market_share,
    (rank() over (partition by market, visit_month order by visits desc))::int as market_rank
from standings
qualify market_rank <= 5
