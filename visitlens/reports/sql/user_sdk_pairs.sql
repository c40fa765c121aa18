-- The SDK versions that each user ran from June to November 2019.
select distinct user_id, sdk_version
from visits
where sdk_version is not null and visit_date between '2019-06-01' and '2019-11-30'
