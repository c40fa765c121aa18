-- Weekly brand visits per brand record, flagged by the curated list.
with weekly as (select brand, visit_week, count(*) as n from visits group by all),
records as (select brand, count(*) over (partition by brand) as k from brands)
select
    brand,
    visit_week,
    n * coalesce(k, 1) as weekly_visits,
    (exists (from top_brand_list t where t.brand = weekly.brand))::int as top_brands
from weekly
left join records using (brand)
