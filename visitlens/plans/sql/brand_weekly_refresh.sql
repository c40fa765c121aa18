-- Weekly brand visits, and the part of them that was loaded from November 2019 on.
select
    brand,
    visit_week,
    count(*) as weekly_visits,
    count(*) filter (loaded_utc >= timestamptz '2019-11-01 00:00:00+00') as added_visits,
    case added_visits
        when 0 then 'unchanged' when weekly_visits then 'inserted' else 'updated'
    end as merge_action
from visits
group by brand, visit_week
