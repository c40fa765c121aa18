-- Terminated surveys of November 2019, as a percentage of the settled ones.
select
    count(terminated_timestamp_utc) as terminated_surveys,
    count(*) filter (completed_timestamp_utc is not null or expiry_date <= '2019-12-15')
        as total_surveys,
    100 * terminated_surveys / nullif(total_surveys, 0) as terminated_surveys_percentage_201911
from surveys
where shard_month = date '2019-11-01'
