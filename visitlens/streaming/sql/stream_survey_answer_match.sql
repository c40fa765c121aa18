-- Every pair of an offer and an answer to it that came within 24 hours.
select
    s.survey_id,
    s.app_id,
    s.offered_timestamp_utc,
    r.user_id,
    r.question,
    r.answer_id,
    r.answered_timestamp_utc,
    (epoch_us(answered_timestamp_utc) - epoch_us(offered_timestamp_utc)) // 1000000 as delay_seconds
from surveys s
join survey_responses r on r.survey_id = s.survey_id
where epoch_us(answered_timestamp_utc) - epoch_us(offered_timestamp_utc) between 0 and 86400000000
