-- All registered stops of users who ever had the given phone model.
from raw_visits
semi join (from user_devices where contains(device_model, 'SM-G925P')) using (user_id)
