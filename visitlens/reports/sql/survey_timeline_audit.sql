-- Completed surveys per month and app, and those whose timestamps cast doubt on the completion.
with checked as (
    select
        shard_month,
        app_id,
        epoch_us(completed_timestamp_utc) - epoch_us(viewed_timestamp_utc) as micros,
        terminated_timestamp_utc is not null as is_terminated,
        timezone('UTC', completed_timestamp_utc)::date > expiry_date as is_expired,
        micros >= 0 and micros < 15000000 * loi::bigint as is_rushed
    from surveys
    where completed_timestamp_utc is not null
)
select
    shard_month,
    app_id,
    count(*) as completed_surveys,
    count(*) filter (is_terminated or micros is null or micros < 0 or is_expired or is_rushed)
        as doubtful_surveys,
    count(*) filter (is_terminated) as also_terminated,
    count(*) filter (micros is null) as never_viewed,
    count(*) filter (micros < 0) as before_view,
    count(*) filter (is_expired) as after_expiry,
    count(*) filter (is_rushed) as rushed
from checked
group by all
