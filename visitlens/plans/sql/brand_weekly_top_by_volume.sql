-- Weekly brand visits in the history table, flagged if fewer than 100 brands have more visits.
with volumes as (select brand, count(*) as n from visits group by all),
flags as (
    select brand, ((select count(*) from volumes o where o.n > v.n) < 100)::int as top_brand
    from volumes v
)
select brand, visit_week, count(*) as visits_per_week, top_brand
from visits_history
left join flags using (brand)
group by all
