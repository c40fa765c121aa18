-- The people who answered Female, Male or something else in November 2019.
select
    if(answer_id in ('Female', 'Male'), answer_id, 'Other') as answer_group,
    count(distinct user_id) as respondents
from survey_responses
where shard_month = date '2019-11-01' and question = 'What is your gender?' and user_id is not null
group by all
