-- Each user's group of ids that are linked by chains of shared phones.
with recursive owners as (
    select user_id, device_id
    from (select distinct user_id, device_id from user_devices where user_id is not null)
    qualify count(*) over (partition by device_id) <= 10
),
links as (
    select a.user_id as one, b.user_id as other from owners a join owners b using (device_id)
),
reachable as (
    select user_id, user_id as member from user_devices where user_id is not null
    union
    select user_id, other from reachable join links on one = member
)
select user_id, min(member) as group_id, count(*) as group_size
from reachable
group by all
