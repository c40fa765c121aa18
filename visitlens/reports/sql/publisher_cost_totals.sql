-- The cost of a six-minute survey per publisher, from running rates for exactly that length.
select
    app_publisher,
    (6 * sum(complete_cost))::decimal(38, 2) as total_complete_cost,
    (6 * sum(terminate_cost))::decimal(38, 2) as total_terminate_cost
from publisher_costs
where loi_min = 6 and loi_max = 6
    and not count_terminate_as_complete
    and survey_date_til >= '2019-12-15'
group by all
