-- The latest row of each registered visit, and when the visit was first received.
select distinct on (visit_id)
    visit_id,
    user_id,
    brand,
    arrival_local,
    dwell_seconds,
    received_utc,
    min(received_utc) over (partition by visit_id) as first_received_utc
from raw_visits
order by
    received_utc desc,
    dwell_seconds desc nulls last,
    brand desc nulls last,
    user_id desc nulls last,
    arrival_local desc nulls last
