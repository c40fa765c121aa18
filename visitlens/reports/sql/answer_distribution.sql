-- The November 2019 responses to the gender question, counted by answer.
select answer_id, count(*) as count
from survey_responses
where shard_month = date '2019-11-01' and question = 'What is your gender?'
group by all
