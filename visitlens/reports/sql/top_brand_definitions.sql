-- Every brand's standing by volume, industry rank and curated list.
with volumes as (
    select brand, count(*) as n, (rank() over (order by count(*) desc))::int as volume_rank
    from visits
    group by brand
),
named as (select brand from visits union select brand from brands union from top_brand_list)
select
    brand,
    coalesce(n, 0) as visits,
    volume_rank,
    coalesce(volume_rank <= 100, false)::int as by_volume,
    (exists (
        from brands b
        where b.brand = named.brand
            and coalesce(foot_traffic_industry_rank, transaction_industry_rank) is not null
    ))::int as by_industry_rank,
    (exists (from top_brand_list t where t.brand = named.brand))::int as by_list
from named
left join volumes using (brand)
where brand is not null
