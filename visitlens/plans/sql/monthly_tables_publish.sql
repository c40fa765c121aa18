-- The rows and users in each month of the four monthly sources.
with sources as (
    select 'raw_visits' as source_table, shard_month, user_id from raw_visits
    union all
    select 'filtered_visits', shard_month, user_id from filtered_visits
    union all
    select 'surveys', shard_month, user_id from surveys
    union all
    select 'survey_responses', shard_month, user_id from survey_responses
)
select
    source_table,
    shard_month,
    source_table || strftime(shard_month, '_%Y%m') as monthly_name,
    count(*) as row_count,
    count(distinct user_id) as users
from sources
group by all
