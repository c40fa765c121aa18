-- Registered and rejected stops per model of the phone that the user had on receipt.
with stops as (
    select user_id, received_utc, false as is_rejected from raw_visits
    union all
    select user_id, received_utc, true from filtered_visits
),
credited as (
    select
        is_rejected,
        (
            select device_model
            from user_devices d
            where d.user_id = s.user_id and d.first_seen_utc <= s.received_utc
            order by first_seen_utc desc, device_model desc nulls last
            limit 1
        ) as device_model
    from stops s
)
select
    device_model,
    count(*) filter (not is_rejected) as registered_visits,
    count(*) filter (is_rejected) as rejected_visits,
    100 * rejected_visits / count(*) as rejected_percentage
from credited
group by all
