-- All registered stops of the smallest user id that has stops and the given phone model.
from raw_visits
semi join (from user_devices where contains(device_model, 'SM-G925P')) using (user_id)
qualify user_id = min(user_id) over ()
