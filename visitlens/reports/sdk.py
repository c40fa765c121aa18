"""Location SDK version usage reports. Versions differ in how many stops they detect."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, when

from visitlens.defaults import AS_OF, STABLE_MONTHS
from visitlens.functions.dates import Period, month_of
from visitlens.functions.daysets import count_distinct_days
from visitlens.functions.measures import all_not_null, share_of_group
from visitlens.sources.tables import read_table


def versions_used(visits: DataFrame, period: Period) -> DataFrame:
    """Return distinct (user, SDK version) pairs in a period. Null user ids count as one user."""
    visits_with_version = visits.filter(
        period.holds("visit_date") & all_not_null("sdk_version")
    )
    return visits_with_version.select("user_id", "sdk_version").distinct()


def users_on_one_version(visits: DataFrame, period: Period) -> DataFrame:
    """Return users with exactly one non-null SDK version in a period, along with that version."""
    return (
        visits.filter(
            period.holds("visit_date") & all_not_null("user_id", "sdk_version")
        )
        .groupBy("user_id")
        .agg(
            F.min("sdk_version").alias("sdk_version"),
            F.max("sdk_version").alias("highest"),
        )
        .filter(col("sdk_version") == col("highest"))
        .drop("highest")
    )


def version_periods(visits: DataFrame) -> DataFrame:
    """Group each user's visit dates into SDK version periods, labeled first, upgrade or rollback.

    Each date uses its highest version. This leaves one row per user and date, so window partitions
    are bounded by the number of dates, even for the most active users.
    """
    user_window = Window.partitionBy("user_id").orderBy("visit_date")
    version = col("sdk_version")
    prev_version = lag("sdk_version").over(user_window)
    change_kind = (
        when(prev_version.isNull(), "first")
        .when(version > prev_version, "upgrade")
        .when(version < prev_version, "rollback")
    )
    return (
        visits.filter(all_not_null("user_id", "visit_date", "sdk_version"))
        .groupBy("user_id", "visit_date")
        .agg(F.max("sdk_version").alias("sdk_version"))
        .withColumn("change", change_kind)
        .withColumn("period", count("change").over(user_window))
        .withColumn("change_kind", last("change", ignorenulls=True).over(user_window))
        .groupBy("user_id", "period", "sdk_version", "change_kind")
        .agg(
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            count("*").alias("visit_days"),
        )
        .select(
            "user_id",
            "first_date",
            "last_date",
            "sdk_version",
            "visit_days",
            "change_kind",
        )
    )


def version_adoption(visits: DataFrame) -> DataFrame:
    """Compute traffic share and visits per user-day by calendar month, platform and SDK version."""
    group_keys = ["visit_month", "platform", "sdk_version"]
    max_version = F.max("sdk_version").over(
        Window.partitionBy("visit_month", "platform")
    )
    return (
        visits.filter(all_not_null("user_id", "visit_date", "sdk_version"))
        .withColumn("visit_month", month_of("visit_date"))
        .groupBy(*group_keys, "user_id")
        .agg(
            count("*").alias("visits"), count_distinct_days("visit_date").alias("days")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("users"),
            F.sum("days").alias("days"),
        )
        .select(
            *group_keys,
            "visits",
            "users",
            share_of_group("visits", "visit_month", "platform").alias("visit_share"),
            (col("visits") / col("days")).alias("visits_per_user_day"),
            (col("sdk_version") == max_version).alias("is_highest"),
        )
    )


def user_sdk_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = STABLE_MONTHS
) -> DataFrame:
    """List the SDK versions that each user ran in the last N full months."""
    period = Period.last_full_months(months, as_of)
    return versions_used(read_table(spark, data_dir, "visits"), period)


def single_sdk_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = STABLE_MONTHS
) -> DataFrame:
    """List the users who ran a single SDK version throughout the last N full months."""
    period = Period.last_full_months(months, as_of)
    return users_on_one_version(read_table(spark, data_dir, "visits"), period)


def user_sdk_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's SDK history as date ranges, showing upgrades and rollbacks."""
    return version_periods(read_table(spark, data_dir, "visits"))


def sdk_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic share and visit detection rate per platform and SDK version."""
    return version_adoption(read_table(spark, data_dir, "visits"))
