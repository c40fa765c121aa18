-- Finished surveys for which no rate gives a price, per publisher and length.
with finished as (
    select distinct
        s.*,
        timezone('UTC', offered_timestamp_utc)::date as offer_date,
        (select min(app_publisher) from survey_apps a where a.app_id = s.app_id) as app_publisher
    from surveys s
    where coalesce(completed_timestamp_utc, terminated_timestamp_utc) is not null
)
select
    app_publisher,
    loi,
    count(*) as unpriced_surveys,
    min(offer_date) as first_date,
    max(offer_date) as last_date
from finished f
anti join publisher_costs c
    on c.app_publisher = f.app_publisher
    and loi between loi_min and loi_max
    and offer_date between survey_date_from and survey_date_til
    and if(
        completed_timestamp_utc is not null or count_terminate_as_complete,
        complete_cost,
        terminate_cost
    ) is not null
group by all
