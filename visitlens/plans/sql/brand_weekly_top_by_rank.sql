-- Weekly brand visits per brand record, flagged if that record has an industry rank.
with weekly as (select brand, visit_week, count(*) as n from visits group by all),
records as (select *, count(*) over (partition by brand) as k from brands)
select
    brand,
    visit_week,
    n * coalesce(k, 1) as weekly_visits,
    (coalesce(foot_traffic_industry_rank, transaction_industry_rank) is not null)::int as top_brands
from weekly
left join records using (brand)
