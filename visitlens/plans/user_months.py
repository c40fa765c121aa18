"""Build the table of visit days per user and month, and select cohorts from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitlens.defaults import MIN_ACTIVE_DAYS, AS_OF, STABLE_MONTHS
from visitlens.functions.dates import Period
from visitlens.reports.cohorts import (
    monthly_visit_days,
    regular_user_sdk_months,
    stable_users,
)
from visitlens.sources.sinks import preview
from visitlens.sources.stored import save_snapshot
from visitlens.sources.tables import read_table

VISIT_DAYS_TABLE = "user_monthly_data"


def store_visit_days(visits: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the visit days per user and month, and return the stored rows."""
    return save_snapshot(monthly_visit_days(visits), VISIT_DAYS_TABLE, out_dir).read()


def user_monthly_days(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the number of distinct visit days per user and month, and print ten rows."""
    return preview(store_visit_days(read_table(spark, data_dir, "visits"), out_dir))


def active_user_sdk_months(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = STABLE_MONTHS,
    more_than: int = MIN_ACTIVE_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return recent SDK versions and months for users above the day threshold in any month."""
    visits = read_table(spark, data_dir, "visits")
    period = Period.last_full_months(months, as_of)
    return regular_user_sdk_months(
        visits, store_visit_days(visits, out_dir), period, more_than
    )


def stable_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = STABLE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return users with one SDK version and at least ``min_days`` visit days each recent month."""
    visits = read_table(spark, data_dir, "visits")
    period = Period.last_full_months(months, as_of)
    return stable_users(visits, store_visit_days(visits, out_dir), period, min_days)
