-- The final answers to each closed question, counted by month.
with finals as (
    select distinct on (shard_month, survey_id, question) shard_month, question, answer_id
    from survey_responses
    where survey_id is not null and question is not null and answer_id is not null
    order by answered_timestamp_utc desc nulls last, answer_id
),
counted as (select *, count(*) as final_answers from finals group by all)
select
    *,
    final_answers / sum(final_answers) over (partition by shard_month, question) as answer_share
from counted
