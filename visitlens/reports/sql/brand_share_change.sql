-- Monthly brand shares beside those of one and twelve months earlier.
with shares as (
    select *, visits / sum(visits) over (partition by visit_month) as visit_share
    from (
        select brand, date_trunc('month', visit_date)::date as visit_month, count(*) as visits
        from visits
        where visit_date is not null
        group by 1, 2
    )
)
select
    s.*,
    case when s.visit_month - interval 1 month in (select visit_month from shares)
        then coalesce(m.visit_share, 0) end as share_month_before,
    case when s.visit_month - interval 1 year in (select visit_month from shares)
        then coalesce(y.visit_share, 0) end as share_year_before,
    s.visit_share / y.visit_share as year_ratio
from shares s
left join shares m
    on m.brand is not distinct from s.brand and m.visit_month = s.visit_month - interval 1 month
left join shares y
    on y.brand is not distinct from s.brand and y.visit_month = s.visit_month - interval 1 year
