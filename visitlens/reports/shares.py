"""Brand share of visits across the whole panel, by category and by market."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    map_from_entries,
    rank,
    struct,
    try_divide,
    try_element_at,
)

from visitlens.defaults import MIN_ACTIVE_DAYS, AS_OF, BURGER, SHARE_YEAR, STABLE_MONTHS
from visitlens.functions.dates import Period, month_number, month_of
from visitlens.functions.measures import (
    all_not_null,
    share_of_group,
    sum_if,
    group_total,
)
from visitlens.operators.joins import flag_matching
from visitlens.reports.cohorts import stable_user_ids
from visitlens.sources.tables import read_table, read_tables


def filter_by_flavor(brands: DataFrame, flavor: str) -> DataFrame:
    """Return brand records whose free-text flavor contains ``flavor`` (case-sensitive)."""
    return brands.filter(col("flavor").contains(flavor))


def monthly_shares(
    visits: DataFrame, period: Period, category_brands: DataFrame | None = None
) -> DataFrame:
    """Compute brand visits and share per ``visit_month``, sorted by month and descending share.

    Null brands form their own group. If ``category_brands`` is given, only those brands contribute
    to the total, and their visits are counted once per matching brand record.
    """
    return shares_from_counts(monthly_counts(visits), period, category_brands)


def monthly_counts(visits: DataFrame) -> DataFrame:
    """Count visits per brand and ``visit_month``, including null keys."""
    return visits.groupBy("brand", "visit_month").agg(count("*").alias("visits"))


def shares_from_counts(
    counts: DataFrame, period: Period, category_brands: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`monthly_shares` from the output of :func:`monthly_counts`."""
    counts = counts.filter(period.holds("visit_month"))
    if category_brands is not None:
        counts = (
            counts.join(category_brands, "brand")
            .groupBy("brand", "visit_month")
            .agg(F.sum("visits").alias("visits"))
        )
    return (
        counts.withColumn("total_monthly_visits", group_total("visits", "visit_month"))
        .withColumn(
            "monthly_share_of_visit", col("visits") / col("total_monthly_visits")
        )
        .orderBy("visit_month", desc("monthly_share_of_visit"), asc_nulls_last("brand"))
    )


def share_history(visits: DataFrame) -> DataFrame:
    """Compute each brand's share per calendar month, with 1-month and 12-month lags.

    A lagged share is 0 if the brand had no visits that month, and null if the month had none at all.
    """
    counts = (
        visits.filter(all_not_null("visit_date"))
        .groupBy("brand", month_of("visit_date").alias("visit_month"))
        .agg(count("*").alias("visits"))
    )
    total_by_month = (
        counts.groupBy("visit_month")
        .agg(F.sum("visits").alias("total"))
        .agg(map_from_entries(collect_list(struct("visit_month", "total"))))
        .scalar()
    )
    brand_window = Window.partitionBy("brand").orderBy("month_number")

    def lagged_share(months_ago: int) -> Column:
        brand_visits = F.sum("visits").over(
            brand_window.rangeBetween(-months_ago, -months_ago)
        )
        total_visits = try_element_at(
            total_by_month, add_months("visit_month", -months_ago)
        )
        return coalesce(brand_visits, lit(0)) / total_visits

    return (
        counts.withColumn("month_number", month_number("visit_month"))
        .select(
            *counts.columns,
            lagged_share(0).alias("visit_share"),
            lagged_share(1).alias("share_month_before"),
            lagged_share(12).alias("share_year_before"),
        )
        .withColumn("year_ratio", try_divide("visit_share", "share_year_before"))
    )


def market_leaders(visits: DataFrame, brands: DataFrame, top: int = 5) -> DataFrame:
    """Return the brands ranked ``top`` or better per market and ``visit_month``, including ties.

    A brand listed in multiple markets is ranked in each.
    """
    brand_markets = brands.select("brand", "market").dropna().distinct()
    rank_window = Window.partitionBy("market", "visit_month").orderBy(desc("visits"))
    return (
        visits.filter(all_not_null("visit_month"))
        .groupBy("brand", "visit_month")
        .agg(count("*").alias("visits"), count_distinct("user_id").alias("visitors"))
        .join(brand_markets, "brand")
        .select(
            "market",
            "visit_month",
            "brand",
            "visits",
            "visitors",
            share_of_group("visits", "market", "visit_month").alias("market_share"),
            rank().over(rank_window).alias("market_rank"),
        )
        .filter(col("market_rank") <= top)
    )


def compare_stable_panel_shares(
    visits: DataFrame, period: Period, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Compute each brand's share per calendar month for all users and for the stable panel.

    The difference shows how much of a share is driven by users who join, leave or update.
    """
    period_visits = visits.filter(period.holds("visit_date"))
    stable_users = stable_user_ids(visits, period, min_days)
    counts = period_visits.groupBy(
        "user_id", "brand", month_of("visit_date").alias("visit_month")
    ).count()
    return (
        flag_matching(counts, stable_users, "user_id", "is_stable")
        .groupBy("brand", "visit_month")
        .agg(
            F.sum("count").alias("visits"),
            sum_if(col("is_stable"), "count").alias("stable_visits"),
        )
        .withColumn("visit_share", share_of_group("visits", "visit_month"))
        .withColumn("stable_share", share_of_group("stable_visits", "visit_month"))
    )


def brand_share(
    spark: SparkSession, data_dir: str, *, year: int = SHARE_YEAR
) -> DataFrame:
    """Report each brand's monthly share of all visits for one year."""
    shares = brand_share_with_counts(spark, data_dir, year=year)
    return shares.select("brand", "visit_month", "monthly_share_of_visit")


def brand_share_with_counts(
    spark: SparkSession, data_dir: str, *, year: int = SHARE_YEAR
) -> DataFrame:
    """Report monthly brand shares for one year, with the underlying visit counts and totals."""
    return monthly_shares(read_table(spark, data_dir, "visits"), Period.year(year))


def category_brand_share(
    spark: SparkSession, data_dir: str, *, flavor: str = BURGER, year: int = SHARE_YEAR
) -> DataFrame:
    """Report monthly brand shares for one year within a category, such as burger chains."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return monthly_shares(visits, Period.year(year), filter_by_flavor(brands, flavor))


def brand_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly brand shares over the full history, with prior-month and prior-year shares."""
    return share_history(read_table(spark, data_dir, "visits"))


def market_top_brands(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Report the top brands per market and month, with their market shares."""
    return market_leaders(*read_tables(spark, data_dir, "visits", "brands"), top)


def stable_panel_brand_share(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = STABLE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Compare recent monthly brand shares between the stable panel and all users."""
    period = Period.last_full_months(months, as_of)
    return compare_stable_panel_shares(
        read_table(spark, data_dir, "visits"), period, min_days
    )
