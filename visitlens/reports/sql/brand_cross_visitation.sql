-- Shared visitors and lift of every two known brands in 2019.
with members as (
    select distinct user_id, brand
    from visits
    join brands using (brand)
    where user_id is not null and year(visit_month) = 2019
),
sized as (select *, count(*) over (partition by brand) as visitors from members)
select
    a.brand as brand_a,
    b.brand as brand_b,
    a.visitors as visitors_a,
    b.visitors as visitors_b,
    count(*) as shared_visitors,
    count(*) * (select count(distinct user_id) from members) / (a.visitors * b.visitors) as lift
from sized a
join sized b on a.user_id = b.user_id and a.brand < b.brand
group by 1, 2, 3, 4
