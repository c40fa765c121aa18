-- Each brand's visitors by their latest stated gender, indexed against all who stated one.
with genders as (
    select distinct on (user_id)
        user_id, if(answer_id in ('Female', 'Male'), answer_id, 'Other') as answer_group
    from survey_responses
    where question = 'What is your gender?' and answer_id is not null
    order by answered_timestamp_utc desc nulls last, answer_id
),
seen as (from visits join genders using (user_id) where brand is not null),
usual as (
    select
        answer_group,
        count(distinct user_id) / (select count(distinct user_id) from seen) as usual_share
    from seen
    group by answer_group
),
audiences as (
    select brand, answer_group, count(*) as visits, count(distinct user_id) as visitors
    from seen
    group by all
)
select
    audiences.*,
    visitors / sum(visitors) over (partition by brand) as audience_share,
    100 * audience_share / usual_share as audience_index
from audiences
join usual using (answer_group)
