-- Distinct visits per brand and stored week, flagged by the curated list.
with weekly as (
    select brand, visit_week, count(distinct visit_id) as weekly_visits from visits group by all
)
select *, (exists (from top_brand_list t where t.brand = weekly.brand))::int as top_brands
from weekly
