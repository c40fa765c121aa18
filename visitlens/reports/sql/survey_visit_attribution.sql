-- Each distinct offer with its user's latest stop received in the 24 hours before it.
select distinct on (s.survey_id, s.user_id, s.offered_timestamp_utc)
    s.survey_id,
    s.user_id,
    s.offered_timestamp_utc,
    v.visit_id,
    v.brand,
    (epoch_us(s.offered_timestamp_utc) - epoch_us(v.received_utc)) // 1000000 as lag_seconds
from surveys s
left join raw_visits v
    on v.user_id = s.user_id
    and epoch_us(s.offered_timestamp_utc) - epoch_us(v.received_utc) between 0 and 86400000000
order by v.received_utc desc, v.visit_id desc, v.brand desc nulls last
