-- Delivered visits per UTC date of their load and the status that they get.
with checked as (
    select
        *,
        case
            when user_id is null then 'no_user'
            when visit_date is null or visit_week is null or visit_month is null then 'no_date'
            when visit_month <> date_trunc('month', visit_date)
                or visit_date not between visit_week and visit_week + 6 then 'wrong_bucket'
        end as fault
    from visits
),
numbered as (
    select *, row_number() over (partition by visit_id, fault order by loaded_utc) as place
    from checked
)
select
    timezone('UTC', loaded_utc)::date as load_date,
    coalesce(fault, if(place = 1, 'loaded', 'repeat')) as status,
    count(*) as row_count
from numbered
group by all
