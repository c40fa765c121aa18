"""Active and stable user cohorts, and their visits.

A user is *active* in a month if their phone reported data on enough days of it. A user is
*stable* over a period if they kept one SDK version and made visits on enough days of every month.
"""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from visitlens.defaults import (
    MIN_ACTIVE_DAYS,
    MIN_ACTIVE_MONTHS,
    AS_OF,
    FOOD_SERVICE,
    STABLE_MONTHS,
)
from visitlens.functions.dates import (
    Period,
    explode_month_offsets,
    month_number,
    month_of,
    month_start,
)
from visitlens.functions.daysets import count_distinct_days
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import salted_semi_join, semi_join
from visitlens.reports.extracts import in_vertical
from visitlens.reports.sdk import users_on_one_version
from visitlens.sources.tables import read_table, read_tables

# The first month that has a full month of clean visits before it.
FIRST_COHORT_MONTH = date(2016, 8, 1)


def active_users(
    user_days: DataFrame,
    period: Period,
    min_months: int = 1,
    min_days: int = MIN_ACTIVE_DAYS,
    *,
    count_rows: bool = False,
) -> DataFrame:
    """Return users with ``min_days`` or more days of data in at least ``min_months`` of a period.

    With ``count_rows``, duplicate records for a month are counted separately.
    """
    month_count = count("*") if count_rows else count_distinct(month_of("visit_month"))
    return (
        user_days.filter(
            all_not_null("user_id")
            & period.holds("visit_month")
            & (col("days_data") >= min_days)
        )
        .groupBy("user_id")
        .agg(month_count.alias("months"))
        .filter(col("months") >= min_months)
        .select("user_id")
    )


def monthly_visit_days(visits: DataFrame) -> DataFrame:
    """Count distinct visit days per user and calendar month as ``monthly_visits``.

    Null user ids form one group, and a user's undated visits count as one day in a null month.
    """
    return visits.groupBy("user_id", month_of("visit_date").alias("visit_month")).agg(
        greatest(count_distinct_days("visit_date"), lit(1)).alias("monthly_visits")
    )


def stable_users(
    visits: DataFrame,
    visit_days: DataFrame,
    period: Period,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return a period's stable users and their SDK version, given :func:`monthly_visit_days`."""
    regular_users = (
        visit_days.filter(
            period.holds("visit_month") & (col("monthly_visits") >= min_days)
        )
        .groupBy("user_id")
        .count()
        .filter(col("count") == period.months)
    )
    return users_on_one_version(visits, period).join(
        regular_users, "user_id", "left_semi"
    )


def stable_user_ids(
    visits: DataFrame, period: Period, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Return the ids of the :func:`stable_users` using only a single pass over the visits."""
    qualifying_months = count_if(col("days") >= min_days)
    is_stable = (qualifying_months == period.months) & (
        F.min("lowest") == F.max("highest")
    )
    return (
        visits.filter(period.holds("visit_date") & all_not_null("user_id"))
        .groupBy("user_id", month_of("visit_date"))
        .agg(
            count_distinct_days("visit_date").alias("days"),
            F.min("sdk_version").alias("lowest"),
            F.max("sdk_version").alias("highest"),
        )
        .groupBy("user_id")
        .agg(is_stable.alias("is_stable"))
        .filter("is_stable")
        .select("user_id")
    )


def regular_user_sdk_months(
    visits: DataFrame,
    visit_days: DataFrame,
    period: Period,
    more_than: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return a period's distinct (user, SDK version, visit month) rows for regular users.

    A user is regular if any month in ``visit_days`` has over ``more_than`` visit days.
    """
    regular_users = visit_days.filter(col("monthly_visits") > more_than)
    sdk_months = (
        visits.filter(period.holds("visit_date") & all_not_null("sdk_version"))
        .select("user_id", "sdk_version", "visit_month")
        .distinct()
    )
    return semi_join(sdk_months, regular_users, "user_id")


def cohort_sizes(
    visits: DataFrame,
    user_days: DataFrame,
    months: Period,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Compute the size of each cohort as of the first day of each month in ``months``.

    Each table is read once: it is aggregated to one row per user and month, and that row is
    exploded to the later months whose lookback window includes it.
    """

    def group_by_lookback(user_months: DataFrame, lookback_months: int) -> GroupedData:
        return (
            user_months.repartition("user_id")
            .withColumn(
                "as_of_month",
                explode_month_offsets("month", range(1, lookback_months + 1)),
            )
            .groupBy("as_of_month", "user_id")
        )

    active_months = (
        user_days.filter(
            all_not_null("user_id", "visit_month") & (col("days_data") >= min_days)
        )
        .select("user_id", month_of("visit_month").alias("month"))
        .distinct()
    )
    active = (
        group_by_lookback(active_months, MIN_ACTIVE_MONTHS)
        .count()
        .groupBy("as_of_month")
        .agg(
            count("*").alias("any_month_users"),
            count_if(col("count") == MIN_ACTIVE_MONTHS).alias("every_month_users"),
        )
    )

    lookback_period = Period(
        month_start(months.start, -STABLE_MONTHS), month_start(months.end, -1)
    )
    monthly_stats = (
        visits.filter(all_not_null("user_id") & lookback_period.holds("visit_date"))
        .groupBy("user_id", month_of("visit_date").alias("month"))
        .agg(
            (count_distinct_days("visit_date") >= min_days).alias("is_regular"),
            F.min("sdk_version").alias("lowest"),
            F.max("sdk_version").alias("highest"),
        )
    )
    stable = (
        group_by_lookback(monthly_stats, STABLE_MONTHS)
        .agg(
            (F.min("lowest") == F.max("highest")).alias("one_version"),
            (count_if("is_regular") == STABLE_MONTHS).alias("always_regular"),
        )
        .filter("one_version")
        .groupBy("as_of_month")
        .agg(
            count("*").alias("single_sdk_users"),
            count_if("always_regular").alias("stable_users"),
        )
    )

    calendar = visits.sparkSession.range(months.months, numPartitions=1).select(
        add_months(lit(months.start), col("id").cast("int")).alias("as_of_month")
    )
    sizes = calendar.join(active, "as_of_month", "left").join(
        stable, "as_of_month", "left"
    )
    return sizes.fillna(0)


def retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first visit month."""
    months_since = month_number("month") - month_number("cohort_month")
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_month"))
    return (
        visits.filter(all_not_null("user_id", "visit_date"))
        .select("user_id", month_of("visit_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("retained_users"))
        .withColumn("cohort_users", cohort_users)
        .select("cohort_month", "months_since", "cohort_users", "retained_users")
        .withColumn("retention", col("retained_users") / col("cohort_users"))
    )


def active_any_month_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return all visits by users who were active in any of the last full months."""
    visits, user_days = read_tables(spark, data_dir, "visits", "user_days_per_month")
    cohort = active_users(
        user_days, Period.last_full_months(months, as_of), 1, min_days
    )
    return salted_semi_join(visits, cohort, "user_id")


def active_every_month_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return all visits by users with at least ``months`` active records in the last full months.

    Records are not deduplicated, so a duplicate month can make up for a missing one.
    """
    visits, user_days = read_tables(spark, data_dir, "visits", "user_days_per_month")
    period = Period.last_full_months(months, as_of)
    cohort = active_users(user_days, period, months, min_days, count_rows=True)
    return salted_semi_join(visits, cohort, "user_id")


def active_any_month_vertical_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return visits to one vertical by users who were active in any of the last full months."""
    visits, user_days, brands = read_tables(
        spark, data_dir, "visits", "user_days_per_month", "brands"
    )
    cohort = active_users(
        user_days, Period.last_full_months(months, as_of), 1, min_days
    )
    return salted_semi_join(in_vertical(visits, brands, vertical), cohort, "user_id")


def active_every_month_vertical_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return visits to one vertical by users who were active in each of the last full months."""
    visits, user_days, brands = read_tables(
        spark, data_dir, "visits", "user_days_per_month", "brands"
    )
    cohort = active_users(
        user_days, Period.last_full_months(months, as_of), months, min_days
    )
    return salted_semi_join(in_vertical(visits, brands, vertical), cohort, "user_id")


def cohort_sizes_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_COHORT_MONTH,
    as_of: date = AS_OF,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Report the active, single-SDK and stable cohort sizes at the start of every month."""
    visits, user_days = read_tables(spark, data_dir, "visits", "user_days_per_month")
    months = Period(month_start(since), month_start(as_of, 1))
    return cohort_sizes(visits, user_days, months, min_days)


def panel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention by the month in which users joined the panel."""
    return retention(read_table(spark, data_dir, "visits"))
