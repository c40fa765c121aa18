-- Surveys of November 2019 that were only viewed, as a percentage of the settled ones.
select
    count(viewed_timestamp_utc)
        filter (coalesce(completed_timestamp_utc, terminated_timestamp_utc) is null)
        as viewed_surveys,
    count(*) filter (completed_timestamp_utc is not null or expiry_date <= '2019-12-15')
        as total_surveys,
    100 * viewed_surveys / nullif(total_surveys, 0) as viewed_surveys_percentage_201911
from surveys
where shard_month = date '2019-11-01'
