-- The visit ids whose user, brand and date differ between the two clean tables.
with present as (select visit_id, user_id, brand, visit_date from visits),
past as (select visit_id, user_id, brand, visit_date from visits_history),
differing as (
    select distinct visit_id
    from ((from present except from past) union (from past except from present))
),
counted as (
    select
        visit_id,
        (select count(*) from present where visit_id = d.visit_id) as visits_rows,
        (select count(*) from past where visit_id = d.visit_id) as history_rows
    from differing d
)
select
    visit_id,
    case 0
        when history_rows then 'only_visits' when visits_rows then 'only_history' else 'changed'
    end as difference,
    visits_rows,
    history_rows
from counted
