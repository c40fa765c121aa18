-- Per brand and month, the last answers of the completed surveys that its visits prompted.
with completed as (
    select distinct on (survey_id) survey_id, user_id, offered_timestamp_utc
    from surveys
    where completed_timestamp_utc is not null
    order by offered_timestamp_utc, user_id nulls last
),
prompted as (
    select distinct on (survey_id) survey_id, brand,
        date_trunc('month', offered_timestamp_utc at time zone 'UTC')::date as survey_month
    from completed
    join raw_visits using (user_id)
    where epoch_us(offered_timestamp_utc) - epoch_us(received_utc) between 0 and 86400000000
    order by received_utc desc, visit_id desc, brand desc nulls last
),
answers as (
    select distinct on (survey_id, question) survey_id, question, answer_id
    from survey_responses
    where answer_id is not null
    order by answered_timestamp_utc desc nulls last, answer_id
),
purchases as (
    select survey_id, (answer_id = 'Yes')::int as bought
    from answers
    where question = 'Did you buy anything on this stop?' and answer_id in ('Yes', 'No')
),
scores as (
    select survey_id, try_cast(answer_id as int) as score
    from answers
    where question = 'How would you score the stop, from 1 to 5?'
        and answer_id in ('1', '2', '3', '4', '5')
),
traffic as (
    select brand, date_trunc('month', visit_date)::date as survey_month,
        count(distinct visit_id) as visit_count
    from visits
    group by all
)
select
    brand,
    survey_month,
    count(*) as surveys,
    count(bought) as purchase_answers,
    avg(bought) as purchase_rate,
    avg(score) as mean_score,
    avg(bought) * coalesce(any_value(visit_count), 0) as estimated_purchases
from prompted
left join purchases using (survey_id)
left join scores using (survey_id)
left join traffic using (brand, survey_month)
where brand is not null
group by brand, survey_month
