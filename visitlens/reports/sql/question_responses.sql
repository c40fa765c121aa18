-- The November 2019 responses to the gender question on one platform.
select survey_id, user_id, answer_id
from survey_responses
where shard_month = date '2019-11-01'
    and question = 'What is your gender?'
    and survey_platform = 'Typeform'
order by 1
