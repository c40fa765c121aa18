-- Android food-service visits of January 2018 on that month's top Android SDK.
with on_top_version as (
    from visits
    where platform = 2 and visit_month = date '2018-01-01'
    qualify sdk_version = max(sdk_version) over ()
)
select v.*, b.* exclude (brand)
from on_top_version v
join brands b on b.brand = v.brand and b.vertical = 'Food Service'
