"""Outcomes of detected stops: registered, rejected by a filter rule, or loaded as clean visits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    rank,
    row_number,
    to_date,
    when,
)

from visitlens.defaults import AS_OF, RECONCILED_MONTH
from visitlens.functions.dates import Period, month_of, utc_date
from visitlens.functions.measures import all_not_null, percentage, sum_if
from visitlens.operators.skew import repartition_by_key
from visitlens.sources.tables import filter_month_partition, read_table, read_tables


def all_stops(raw_visits: DataFrame, filtered_visits: DataFrame) -> DataFrame:
    """Union both feeds, adding an ``is_rejected`` flag and a matching ``outcome`` label."""
    stops = raw_visits.withColumn("is_rejected", lit(False)).unionByName(
        filtered_visits.withColumn("is_rejected", lit(True)), allowMissingColumns=True
    )
    outcome = when(col("is_rejected"), "rejected").otherwise("registered")
    return stops.withColumn("outcome", outcome)


def rejections_by_rule(filtered_visits: DataFrame, period: Period) -> DataFrame:
    """Count rejected stops, grouped and sorted by local arrival month and filter rule."""
    return (
        filtered_visits.filter(period.holds("arrival_local"))
        .groupBy(
            month_of(to_date("arrival_local")).alias("visit_month"), "filtered_rule"
        )
        .agg(count("*").alias("visit_count"))
        .orderBy("visit_month", asc_nulls_last("filtered_rule"))
    )


def reconcile_stop_counts(
    raw_visits: DataFrame, filtered_visits: DataFrame, month: date
) -> DataFrame:
    """Return one row with the total and registered stop counts for a delivery month."""
    return filter_month_partition(all_stops(raw_visits, filtered_visits), month).agg(
        count("*").alias("total_visits"),
        count_if(~col("is_rejected")).alias("registered_visits"),
    )


def visit_funnel(
    raw_visits: DataFrame,
    filtered_visits: DataFrame,
    visits: DataFrame,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Count stops by outcome, and registered ids also rejected or loaded, per delivery month.

    The three tables are unioned and sorted by visit id instead of joined, so duplicate ids cause no
    fan-out. Each task sorts at most about ``rows_per_task`` rows, regardless of table size.
    """
    stops = all_stops(raw_visits, filtered_visits).select(
        "visit_id", "shard_month", "is_rejected"
    )
    unioned = stops.unionByName(visits.select("visit_id"), allowMissingColumns=True)
    is_rejected = col("is_rejected")
    is_clean = is_rejected.isNull()
    visit_window = Window.partitionBy("visit_id").orderBy("is_rejected", "shard_month")
    unbounded_window = visit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_copy = row_number().over(visit_window) == rank().over(visit_window)
    is_first_registration = ~is_rejected & col("is_first_copy")
    return (
        repartition_by_key(unioned, "visit_id", "copies", rows_per_task)
        .select(
            "*",
            is_first_copy.alias("is_first_copy"),
            bool_or(is_rejected).over(unbounded_window).alias("ever_rejected"),
            bool_or(is_clean).over(unbounded_window).alias("ever_clean"),
        )
        .filter(all_not_null("shard_month"))
        .groupBy("shard_month")
        .agg(
            F.sum("copies").alias("total_visits"),
            sum_if(~is_rejected, "copies").alias("registered_visits"),
            sum_if(is_rejected, "copies").alias("rejected_visits"),
            percentage("registered_visits", "total_visits").alias(
                "registered_percentage"
            ),
            count_if(is_first_registration).alias("registered_ids"),
            count_if(is_first_registration & col("ever_rejected")).alias(
                "also_rejected_ids"
            ),
            count_if(is_first_registration & col("ever_clean")).alias("clean_ids"),
        )
    )


def load_delays(
    visits: DataFrame, within_days: Sequence[int] = (1, 3, 7, 30)
) -> DataFrame:
    """Compute the percentage of visits loaded within each day threshold, per calendar month.

    The delay is measured from the visit date to the UTC date of its first load.
    """
    delay = datediff(utc_date(F.min("loaded_utc")), "visit_date")
    loaded_percentages = (
        (count_if(col("delay") <= days) * 100.0 / count("*")).alias(
            f"loaded_by_day_{days}"
        )
        for days in within_days
    )
    return (
        visits.filter(all_not_null("visit_date"))
        .groupBy("visit_id", "visit_date")
        .agg(delay.alias("delay"))
        .groupBy(month_of("visit_date").alias("visit_month"))
        .agg(
            count("*").alias("visits"),
            *loaded_percentages,
            F.max("delay").alias("longest_delay_days"),
        )
    )


def filtered_visits_by_rule(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Count rejected stops per month and filter rule over the last N full months."""
    period = Period.last_full_months(months, as_of)
    return rejections_by_rule(read_table(spark, data_dir, "filtered_visits"), period)


def visit_reconciliation(
    spark: SparkSession, data_dir: str, *, month: date = RECONCILED_MONTH
) -> DataFrame:
    """Count the total and registered stops delivered in one month."""
    return reconcile_stop_counts(
        *read_tables(spark, data_dir, "raw_visits", "filtered_visits"), month
    )


def monthly_visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly funnel of stops, from rejection or registration to the clean table."""
    return visit_funnel(
        *read_tables(spark, data_dir, "raw_visits", "filtered_visits", "visits")
    )


def visit_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit load latency per month, which indicates when a month's figures are final."""
    return load_delays(read_table(spark, data_dir, "visits"))
