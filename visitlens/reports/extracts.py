"""Row-level extracts of visits to one vertical, enriched with brand details."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from visitlens.defaults import (
    ANDROID,
    EXTRACT_MONTH,
    FOOD_SERVICE,
    NEW_BRANDS_AFTER,
    PREVIEW_ROWS,
)
from visitlens.functions.dates import month_start
from visitlens.operators.ranking import take_ordered
from visitlens.sources.sinks import preview
from visitlens.sources.tables import read_tables


def with_brand_details(
    visits: DataFrame, brands: DataFrame, vertical: str
) -> DataFrame:
    """Join each visit to every record of its brand in ``vertical``.

    The join can fan out: a brand with two matching records produces two rows per visit.
    """
    detail_columns = [column for column in brands.columns if column != "brand"]
    vertical_brands = brands.filter(col("vertical") == vertical)
    return visits.join(vertical_brands, "brand").select(
        *visits.columns, *detail_columns
    )


def in_vertical(visits: DataFrame, brands: DataFrame, vertical: str) -> DataFrame:
    """Filter to visits whose brand has at least one record in ``vertical``, without fan-out."""
    vertical_brands = brands.filter(col("vertical") == vertical)
    return visits.join(vertical_brands, "brand", "left_semi").select(*visits.columns)


def on_highest_sdk(visits: DataFrame, among: DataFrame) -> DataFrame:
    """Return visits on the highest SDK version in ``among``, or no rows if it has no version.

    The version is a scalar subquery, so it filters the scan and avoids shuffling visits.
    """
    return visits.filter(col("sdk_version") == among.agg(F.max("sdk_version")).scalar())


def examples(extract: DataFrame, rows: int, repeatable: bool) -> DataFrame:
    """Return up to ``rows`` example rows from an extract.

    With ``repeatable``, the result is deterministic but requires a full scan. Otherwise, Spark
    stops reading as soon as it reaches the limit.
    """
    return take_ordered(extract, rows) if repeatable else extract.limit(rows)


def vertical_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    rows: int = PREVIEW_ROWS,
    repeatable: bool = False,
) -> DataFrame:
    """Return example visits to one vertical, with brand details."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return examples(with_brand_details(visits, brands, vertical), rows, repeatable)


def vertical_visits_after(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    after: date = EXTRACT_MONTH,
    rows: int = PREVIEW_ROWS,
    repeatable: bool = False,
) -> DataFrame:
    """Return example visits to one vertical from months that start strictly after a date."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    visits_after_cutoff = visits.filter(col("visit_month") > after)
    return examples(
        with_brand_details(visits_after_cutoff, brands, vertical), rows, repeatable
    )


def vertical_visits_in_month(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    month: date = EXTRACT_MONTH,
) -> DataFrame:
    """Return all visits to one vertical in a month, with brand details, and print ten rows."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    month_visits = visits.filter(col("visit_month") == month_start(month))
    return preview(with_brand_details(month_visits, brands, vertical))


def latest_sdk_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    added_after: date = NEW_BRANDS_AFTER,
    month_of_year: int = 1,
    platform: int = ANDROID,
    rows: int = PREVIEW_ROWS,
    repeatable: bool = False,
) -> DataFrame:
    """Return example visits to new brands on a platform's highest SDK version for a calendar month.

    ``platform`` and ``month_of_year`` (January by default, in any year) only select the version.
    The returned visits may have any platform and date.
    """
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    is_reference_visit = (col("platform") == platform) & (
        F.month("visit_date") == month_of_year
    )
    sdk_visits = on_highest_sdk(visits, among=visits.filter(is_reference_visit))
    new_brands = brands.filter(col("date_added") > added_after)
    return examples(
        with_brand_details(sdk_visits, new_brands, vertical), rows, repeatable
    )


def latest_sdk_visits_in_month(
    spark: SparkSession,
    data_dir: str,
    *,
    vertical: str = FOOD_SERVICE,
    month: date = EXTRACT_MONTH,
    platform: int = ANDROID,
) -> DataFrame:
    """Return a vertical's visits on the highest SDK for a platform and month; print ten rows."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    scoped_visits = visits.filter(
        (col("platform") == platform) & (col("visit_month") == month_start(month))
    )
    return preview(
        with_brand_details(
            on_highest_sdk(scoped_visits, scoped_visits), brands, vertical
        )
    )
