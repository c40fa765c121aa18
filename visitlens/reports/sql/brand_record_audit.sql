-- Brands with several records, the columns on which these disagree, and their visits.
with repeated as (
    select
        brand,
        count(*) as records,
        concat_ws(
            ',',
            if(count(distinct [vertical]) > 1, 'vertical', null),
            if(count(distinct [market]) > 1, 'market', null),
            if(count(distinct [flavor]) > 1, 'flavor', null),
            if(count(distinct [date_added]) > 1, 'date_added', null),
            if(
                count(distinct [foot_traffic_industry_rank]) > 1, 'foot_traffic_industry_rank', null
            ),
            if(count(distinct [transaction_industry_rank]) > 1, 'transaction_industry_rank', null)
        ) as conflicts
    from brands
    where brand is not null
    group by brand
    having count(*) > 1
),
visited as (
    select *, (select count(*) from visits v where v.brand = r.brand) as visits from repeated r
)
select *, visits * (records - 1) as surplus_visits
from visited
