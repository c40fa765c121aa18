-- What each publisher is owed per month, pricing each finished survey at its lowest valid rate.
with finished as (
    select distinct
        s.*,
        (select min(app_publisher) from survey_apps a where a.app_id = s.app_id) as app_publisher
    from surveys s
    where coalesce(completed_timestamp_utc, terminated_timestamp_utc) is not null
),
priced as (
    select
        *,
        loi * (
            select min(if(
                f.completed_timestamp_utc is not null or count_terminate_as_complete,
                complete_cost,
                terminate_cost
            ))
            from publisher_costs c
            where c.app_publisher = f.app_publisher
                and f.loi between loi_min and loi_max
                and timezone('UTC', f.offered_timestamp_utc)::date
                    between survey_date_from and survey_date_til
        ) as owed
    from finished f
)
select
    shard_month,
    app_publisher,
    count(*) as finished_surveys,
    count(*) - count(owed) as unpriced_surveys,
    coalesce(sum(owed), 0)::decimal(38, 2) as payout
from priced
group by all
