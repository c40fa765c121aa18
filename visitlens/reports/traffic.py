"""Visit volumes by week, platform, app and market.

These reports count rows without deduplicating, so a visit delivered twice is counted twice.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from visitlens.defaults import (
    MIN_ACTIVE_DAYS,
    MIN_ACTIVE_MONTHS,
    AS_OF,
    FOOD_SERVICE,
    LIMITED_SERVICE,
    VOLUME_BRAND,
    VOLUME_YEAR,
)
from visitlens.functions.dates import Period, week_of
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import join_lookup
from visitlens.operators.ranking import with_count_rank
from visitlens.reports.extracts import in_vertical, with_brand_details
from visitlens.sources.tables import read_table, read_tables

_HIERARCHY = ("vertical", "market", "brand")


def mean_weekly_visits(visits: DataFrame, brand: str, period: Period) -> DataFrame:
    """Return one row with a brand's mean visits per non-empty ``visit_week`` in the period."""
    counts_by_week = (
        visits.filter((col("brand") == brand) & period.holds("visit_week"))
        .groupBy("visit_week")
        .count()
    )
    return counts_by_week.agg(avg("count").alias("average_weekly_volume"))


def visits_by_month_and_platform(visits: DataFrame, year: int) -> DataFrame:
    """Count one year's visits, grouped and sorted by month number and phone platform."""
    return (
        visits.filter(Period.year(year).holds("visit_date"))
        .groupBy(month("visit_date").alias("month"), "platform")
        .agg(count("*").alias("total_visits"))
        .orderBy("month", asc_nulls_last("platform"))
    )


def rank_app_days(visits: DataFrame, period: Period) -> DataFrame:
    """Count visits per app and day of month across the period, and rank the counts globally."""
    app_day_counts = (
        visits.filter(period.holds("visit_date"))
        .groupBy("app_id", dayofmonth("visit_date").alias("date"))
        .agg(count("*").alias("total_visits"))
    )
    return with_count_rank(app_day_counts, "total_visits", "app_rank")


def rank_apps(visits: DataFrame, period: Period) -> DataFrame:
    """Rank apps by average visits per calendar day in the period."""
    app_counts = visits.filter(period.holds("visit_date")).groupBy("app_id").count()
    return with_count_rank(app_counts, "count", "app_rank").select(
        "app_id", (col("count") / period.days).alias("avg_daily_visits"), "app_rank"
    )


def market_visits(
    visits: DataFrame, brands: DataFrame, market: str, *, once_per_record: bool = False
) -> DataFrame:
    """Count visits per brand in one market, sorted by brand.

    With ``once_per_record``, a brand with two records in the market has its visits counted twice.
    Visits are pre-aggregated to one row per brand before the join.
    """
    counts = visits.groupBy("brand").agg(count("*").alias("visits"))
    return market_totals(counts, brands, market, once_per_record=once_per_record)


def market_totals(
    counts: DataFrame, brands: DataFrame, market: str, *, once_per_record: bool = False
) -> DataFrame:
    """Compute :func:`market_visits` from pre-aggregated rows with ``brand`` and ``visits``."""
    market_brands = brands.filter(col("market") == market)
    return (
        counts.join(market_brands, "brand", "inner" if once_per_record else "left_semi")
        .groupBy("brand")
        .agg(F.sum("visits").alias("visits"))
        .orderBy("brand")
    )


def _allocate_distinct_visitors(user_brand_counts: DataFrame) -> DataFrame:
    """Compute visits and additive visitor counts for each hierarchy level, per month and brand.

    ``user_brand_counts`` has one row per month, user and brand. At each level, a user is attributed
    to the first of their brands in the group, in name order, so summing over a group gives its
    distinct visitor count.
    """
    user_window = Window.partitionBy("user_id", "visit_month").orderBy(*_HIERARCHY)
    is_group_start = row_number().over(user_window) == 1
    visitor_flags = {"total_visitors": is_group_start}
    for level in _HIERARCHY:
        is_group_start = is_group_start | ~lag(level).over(user_window).eqNullSafe(
            col(level)
        )
        visitor_flags[f"{level}_visitors"] = is_group_start
    return (
        user_brand_counts.withColumns(visitor_flags)
        .groupBy("visit_month", *_HIERARCHY)
        .agg(
            F.sum("count").alias("visits"),
            *(
                count_if(all_not_null("user_id") & col(name)).alias(name)
                for name in visitor_flags
            ),
        )
    )


def roll_up(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Roll up monthly visits and exact distinct visitors by brand, market, vertical and total.

    A brand with multiple records is assigned to its minimum (vertical, market), nulls last, so
    that every level sums to the same number of visits.
    """
    sort_key = struct(isnull("vertical"), "vertical", isnull("market"), "market")
    brand_lookup = (
        brands.groupBy("brand")
        .agg(F.min(sort_key).alias("home"))
        .select("brand", "home.vertical", "home.market")
    )
    level_structs = [
        struct(
            lit(level).alias("rollup_level"),
            *_HIERARCHY[:depth],
            *(lit(None).cast("string").alias(column) for column in _HIERARCHY[depth:]),
            col(f"{level}_visitors").alias("visitors"),
        )
        for depth, level in enumerate(("total", *_HIERARCHY))
    ]
    counts = join_lookup(
        visits.groupBy("visit_month", "user_id", "brand").count(), brand_lookup, "brand"
    )
    # Count users before exploding rows into the four levels; a distinct count afterwards
    # would hold every user of every group in memory.
    return (
        _allocate_distinct_visitors(counts)
        .select("visit_month", "visits", inline(array(*level_structs)))
        .groupBy("visit_month", "rollup_level", *_HIERARCHY)
        .agg(F.sum("visits").alias("visits"), F.sum("visitors").alias("visitors"))
    )


def weekly_counts(visits: DataFrame) -> DataFrame:
    """Count visits per non-null brand and week of ``visit_date``, with weeks starting on Monday."""
    return (
        visits.filter(all_not_null("brand", "visit_date"))
        .groupBy("brand", week_of("visit_date").alias("visit_week"))
        .agg(count("*").alias("visits"))
    )


def weekly_trend(
    visits: DataFrame,
    weeks: int = 8,
    spike_factor: float = 2.0,
    min_spike_visits: int = 10,
) -> DataFrame:
    """Compute gap-filled weekly brand visits and the average of the preceding ``weeks`` weeks.

    The average is null until the trailing window is full. A week is a spike if it has at least
    ``min_spike_visits`` visits and exceeds ``spike_factor`` times the average.
    """
    brand_window = Window.partitionBy("brand").orderBy("visit_week")
    days_to_next = datediff(lead("visit_week").over(brand_window), "visit_week")
    filled_counts = (
        weekly_counts(visits)
        .withColumn("span", coalesce(days_to_next, lit(7)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 7, lit(7))))
        .select(
            "brand",
            date_add("visit_week", "offset").alias("visit_week"),
            when(col("offset") == 0, col("visits")).otherwise(0).alias("visits"),
        )
    )
    trailing_window = brand_window.rowsBetween(-weeks, -1)
    average = when(
        count("*").over(trailing_window) == weeks, avg("visits").over(trailing_window)
    )
    is_spike = (col("visits") >= min_spike_visits) & (
        col("visits") > spike_factor * col("trailing_average")
    )
    return filled_counts.withColumn("trailing_average", average).withColumn(
        "is_spike", coalesce(is_spike, lit(False))
    )


def traffic_per_user_day(
    visits: DataFrame, user_days: DataFrame, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Compute monthly brand visits per 1,000 reported user-days, for each month's active users.

    Duplicate user-month rows are resolved by taking the maximum number of days.
    """
    active_users = (
        user_days.filter(all_not_null("user_id") & (col("days_data") >= min_days))
        .groupBy("user_id", "visit_month")
        .agg(F.max("days_data").alias("days"))
    )
    panel_sizes = active_users.groupBy("visit_month").agg(
        count("*").alias("panel_users"), F.sum("days").alias("panel_days")
    )
    return (
        visits.filter(all_not_null("brand"))
        .groupBy("user_id", "visit_month", "brand")
        .count()
        .join(active_users, ["user_id", "visit_month"])
        .groupBy("brand", "visit_month")
        .agg(F.sum("count").alias("visits"))
        .join(panel_sizes, "visit_month")
        .select("brand", "visit_month", "visits", "panel_users", "panel_days")
        .withColumn(
            "visits_per_1000_days", try_divide(col("visits") * 1000.0, "panel_days")
        )
    )


def avg_weekly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = VOLUME_BRAND,
    year: int = VOLUME_YEAR,
) -> DataFrame:
    """Report a brand's average weekly visits for one year."""
    return mean_weekly_visits(
        read_table(spark, data_dir, "visits"), brand, Period.year(year)
    )


def monthly_platform_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    year: int = VOLUME_YEAR,
) -> DataFrame:
    """Report one year's visits to a vertical by month and platform, counted per brand record."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return visits_by_month_and_platform(
        with_brand_details(visits, brands, vertical), year
    )


def app_day_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
) -> DataFrame:
    """Rank (app, day of month) pairs by recent visits to a vertical, counted per brand record."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    period = Period.last_full_months(months, as_of)
    return rank_app_days(with_brand_details(visits, brands, vertical), period)


def app_avg_daily_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
) -> DataFrame:
    """Rank apps by average daily visits to a vertical over the last full months."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return rank_apps(
        in_vertical(visits, brands, vertical), Period.last_full_months(months, as_of)
    )


def market_visits_join(
    spark: SparkSession, data_dir: str, *, market: str = LIMITED_SERVICE
) -> DataFrame:
    """Report visits per brand in a market, counted once per matching brand record."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return market_visits(visits, brands, market, once_per_record=True)


def market_visits_listed(
    spark: SparkSession, data_dir: str, *, market: str = LIMITED_SERVICE
) -> DataFrame:
    """Report visits per brand in a market, counted once regardless of duplicate brand records."""
    return market_visits(*read_tables(spark, data_dir, "visits", "brands"), market)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly visits and exact distinct visitors at every level from brand to panel."""
    return roll_up(*read_tables(spark, data_dir, "visits", "brands"))


def brand_weekly_trend(
    spark: SparkSession, data_dir: str, *, weeks: int = 8
) -> DataFrame:
    """Report gap-filled weekly visits per brand, with a trailing average and spike flags."""
    return weekly_trend(read_table(spark, data_dir, "visits_history"), weeks)


def panel_normalized_traffic(
    spark: SparkSession, data_dir: str, *, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Report brand traffic per 1,000 active user-days to control for panel growth."""
    visits, user_days = read_tables(spark, data_dir, "visits", "user_days_per_month")
    return traffic_per_user_day(visits, user_days, min_days)
