-- Sets of brands found in 1% of all user months, and in at least ten.
with recursive members as (
    select distinct dense_rank() over (order by user_id, visit_month) as basket, brand
    from visits
    where user_id is not null and brand is not null and visit_month is not null
),
singles as (
    select brand, list(basket) as holders, (select max(basket) from members) as total
    from members
    group by brand
    having count(*) >= 10 and 100 * count(*) >= (select max(basket) from members)
),
grown as (
    select [brand] as brand_set, holders, total from singles
    union all
    select *
    from (
        select
            list_append(g.brand_set, s.brand),
            list_intersect(g.holders, s.holders) as shared,
            g.total
        from grown g
        join singles s on s.brand > g.brand_set[-1]
    )
    where len(shared) >= 10 and 100 * len(shared) >= total
)
select
    brand_set,
    len(brand_set)::int as set_size,
    len(holders) as baskets,
    len(holders) / total as support
from grown
where len(brand_set) > 1
