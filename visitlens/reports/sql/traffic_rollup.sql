-- Monthly visits and visitors per brand, market and vertical, and in total.
with homes as (
    select distinct on (brand) brand, vertical, market
    from brands
    order by vertical nulls last, market nulls last
),
placed as (from visits left join homes using (brand))
select
    visit_month,
    case grouping(vertical, market, brand)
        when 0 then 'brand' when 1 then 'market' when 3 then 'vertical' else 'total'
    end as rollup_level,
    vertical,
    market,
    brand,
    count(*) as visits,
    count(distinct user_id) as visitors
from placed
group by visit_month, rollup (vertical, market, brand)
