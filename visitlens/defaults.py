"""Default job parameters. Each job accepts the ones it needs as keyword arguments."""

from datetime import date

# Reporting date. Jobs never read the system clock, so runs are reproducible.
AS_OF = date(2019, 12, 15)

# Report filter values, spelled exactly as they appear in the input tables.
FOOD_SERVICE = "Food Service"
LIMITED_SERVICE = "LSR"
BURGER = "Burger"
VOLUME_BRAND = "Wendy's"
WATCHED_BRAND = "7-Eleven"
ANDROID = 2
PHONE_MODEL = "SM-G925P"
GENDER_QUESTION = "What is your gender?"
GENDER_ANSWERS = ("Female", "Male")
PURCHASE_QUESTION = "Did you buy anything on this stop?"
SCORE_QUESTION = "How would you score the stop, from 1 to 5?"
SURVEY_PLATFORM = "Typeform"

# Periods covered by the fixed-date reports.
VOLUME_YEAR = 2017
SHARE_YEAR = 2019
RECONCILED_MONTH = date(2017, 5, 1)
EXTRACT_MONTH = date(2018, 1, 1)
NEW_BRANDS_AFTER = date(2018, 1, 1)
SURVEY_MONTH = date(2019, 11, 1)

# Thresholds and sizes.
MIN_ACTIVE_DAYS = 15  # minimum days of data for a user to count as active in a month
MIN_ACTIVE_MONTHS = 3  # lookback window for user activity, in full months
STABLE_MONTHS = 6  # lookback window for SDK stability, in full months
FREQUENT_VISIT_THRESHOLD = (
    2  # frequent visitors exceed this many visits to a brand in a month
)
TOP_BRANDS = 100  # inclusive volume rank cutoff for top brands
SURVEY_MINUTES = 6  # survey length used to compare rate cards
PREVIEW_ROWS = 10
