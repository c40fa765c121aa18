-- Monthly brand visits of active users per thousand of their reported days.
with panel as (
    select user_id, visit_month, max(days_data) as days
    from user_days_per_month
    where user_id is not null
    group by all
    having max(days_data) >= 15
),
sizes as (
    select visit_month, count(*) as panel_users, sum(days)::bigint as panel_days
    from panel
    group by all
)
select
    brand,
    visit_month,
    count(*) as visits,
    panel_users,
    panel_days,
    1000 * count(*) / panel_days as visits_per_1000_days
from visits
join panel using (user_id, visit_month)
join sizes using (visit_month)
where brand is not null
group by brand, visit_month, panel_users, panel_days
