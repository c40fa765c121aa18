-- Survey outcomes and their rates per month and publisher.
with publishers as (
    select app_id, min(app_publisher) as app_publisher from survey_apps group by all
),
counts as (
    select
        shard_month,
        app_publisher,
        count(*) as offered_surveys,
        count(completed_timestamp_utc) as completed_surveys,
        count(terminated_timestamp_utc) as terminated_surveys,
        count(viewed_timestamp_utc)
            filter (coalesce(completed_timestamp_utc, terminated_timestamp_utc) is null)
            as viewed_surveys,
        count(*) filter (completed_timestamp_utc is not null or expiry_date <= '2019-12-15')
            as total_surveys
    from surveys
    left join publishers using (app_id)
    group by all
)
select
    *,
    100 * completed_surveys / nullif(total_surveys, 0) as completed_percentage,
    100 * terminated_surveys / nullif(total_surveys, 0) as terminated_percentage,
    100 * viewed_surveys / nullif(total_surveys, 0) as viewed_percentage
from counts
