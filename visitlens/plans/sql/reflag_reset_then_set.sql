-- Weekly brand visits per brand record: listed brands flagged 1, and all others left at 0.
with weekly as (select brand, visit_week, count(*) as n from visits group by all),
records as (select brand, count(*) over (partition by brand) as k from brands),
unflagged as (
    select brand, visit_week, n * coalesce(k, 1) as weekly_visits
    from weekly
    left join records using (brand)
)
select *, 1 as top_brands from unflagged semi join top_brand_list using (brand)
union all
select *, 0 from unflagged anti join top_brand_list using (brand)
