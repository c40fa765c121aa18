-- Every row of the app table.
select app_id, app_name, platform, app_publisher
from survey_apps
