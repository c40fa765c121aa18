-- The users with one SDK version from June to November 2019.
select user_id, any_value(sdk_version) as sdk_version
from visits
where user_id is not null and visit_date between '2019-06-01' and '2019-11-30'
group by user_id
having count(distinct sdk_version) = 1
