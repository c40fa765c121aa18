"""Frequent visitor reports: users who visit a brand several times within one month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from visitlens.defaults import FREQUENT_VISIT_THRESHOLD, WATCHED_BRAND
from visitlens.functions.measures import all_not_null, sum_if
from visitlens.operators.joins import salted_semi_join
from visitlens.sources.tables import read_table

# Name of the daily count column for the default brand.
DAILY_COLUMN = "seven_eleven_daily_visits"


def frequent_visitors(
    visits: DataFrame, brand: str, more_than: int = FREQUENT_VISIT_THRESHOLD
) -> DataFrame:
    """Return each user and ``visit_month`` whose row count at a brand exceeds ``more_than``.

    Rows with a null month form their own group.
    """
    return (
        visits.filter((col("brand") == brand) & all_not_null("user_id"))
        .groupBy("user_id", "visit_month")
        .count()
        .filter(col("count") > more_than)
        .drop("count")
    )


def count_daily_visits(visits: DataFrame, count_column: str = "visits") -> DataFrame:
    """Count visit rows per date, sorted by date with nulls last."""
    counts = visits.groupBy("visit_date").agg(count("*").alias(count_column))
    return counts.orderBy(asc_nulls_last("visit_date"))


def count_cohort_daily_visits(
    visits: DataFrame, cohort: DataFrame, count_column: str = "visits"
) -> DataFrame:
    """Apply :func:`count_daily_visits` to the visits of a cohort's users."""
    return count_daily_visits(salted_semi_join(visits, cohort, "user_id"), count_column)


def frequent_visitor_shares(
    visits: DataFrame, more_than: int = FREQUENT_VISIT_THRESHOLD
) -> DataFrame:
    """Compute frequent visitor counts and their share of visits per brand and ``visit_month``."""
    is_frequent = col("count") > more_than
    return (
        visits.filter(all_not_null("user_id", "brand", "visit_month"))
        .groupBy("brand", "visit_month", "user_id")
        .count()
        .groupBy("brand", "visit_month")
        .agg(
            count("*").alias("visitors"),
            F.sum("count").alias("visits"),
            count_if(is_frequent).alias("frequent_visitors"),
            sum_if(is_frequent, "count").alias("frequent_visits"),
        )
        .withColumn("frequent_share", col("frequent_visits") / col("visits"))
    )


def frequent_visitor_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = WATCHED_BRAND,
    more_than: int = FREQUENT_VISIT_THRESHOLD,
) -> DataFrame:
    """Return visits to all brands by users who were frequent visitors of one brand in any month."""
    visits = read_table(spark, data_dir, "visits")
    return salted_semi_join(
        visits, frequent_visitors(visits, brand, more_than), "user_id"
    )


def frequent_visitor_daily_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = WATCHED_BRAND,
    more_than: int = FREQUENT_VISIT_THRESHOLD,
    count_column: str = DAILY_COLUMN,
) -> DataFrame:
    """Count daily visits to all brands by the frequent visitors of one brand."""
    visits = read_table(spark, data_dir, "visits")
    return count_cohort_daily_visits(
        visits, frequent_visitors(visits, brand, more_than), count_column
    )


def frequent_visitor_daily_brand_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = WATCHED_BRAND,
    more_than: int = FREQUENT_VISIT_THRESHOLD,
    count_column: str = DAILY_COLUMN,
) -> DataFrame:
    """Count daily visits to one brand by its own frequent visitors."""
    brand_visits = read_table(spark, data_dir, "visits").filter(col("brand") == brand)
    return count_cohort_daily_visits(
        brand_visits, frequent_visitors(brand_visits, brand, more_than), count_column
    )


def brand_frequent_visitors(
    spark: SparkSession, data_dir: str, *, more_than: int = FREQUENT_VISIT_THRESHOLD
) -> DataFrame:
    """Report frequent visitor counts and their share of traffic per brand and month."""
    return frequent_visitor_shares(read_table(spark, data_dir, "visits"), more_than)
