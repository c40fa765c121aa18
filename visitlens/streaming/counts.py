"""Streaming aggregations: weekly brand visits, monthly visit days per user, and daily rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from visitlens.defaults import MIN_ACTIVE_DAYS
from visitlens.functions.dates import month_of, utc_date
from visitlens.functions.daysets import day_count, day_bitmap, nth_day
from visitlens.functions.measures import all_not_null
from visitlens.operators.skew import deduplicate_stream
from visitlens.operators.updates import upsert
from visitlens.reports.rejections import all_stops
from visitlens.reports.top_brands import flag_curated_brands, visits_per_stored_week
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table, stream_table
from visitlens.sources.workspace import resolve_output_dir
from visitlens.streaming.runner import (
    build_batch_writer,
    run_available_now,
    computed_once,
    pin_parameters,
    build_upsert_writer,
)

# A stop is late if it is received more than this many days after its local arrival date.
LATE_AFTER_DAYS = 2


def build_weekly_visits_writer(
    visits: DataFrame, top_brand_list: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Build a writer that counts distinct visits per brand and ``visit_week``, flagging curated brands.

    Deduplication state is keyed by visit, so a hot brand is distributed across all tasks. The
    curated list is static. Each batch reflags the whole table so edits between runs apply to old weeks.
    """
    deduplicated_visits = deduplicate_stream(
        visits.select("brand", "visit_week", "visit_id")
    )
    weekly_counts = visits_per_stored_week(
        deduplicated_visits, "weekly_visits"
    ).withColumn("top_brands", lit(0))
    table.create_if_absent(weekly_counts.schema)

    @computed_once
    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merged = upsert(table.read(), batch, ["brand", "visit_week"])
        table.replace(flag_curated_brands(merged, top_brand_list).hint("rebalance"))

    return build_batch_writer(weekly_counts, table, process_batch)


def build_visit_days_writer(
    visits: DataFrame, table: StoredTable, min_days: int = MIN_ACTIVE_DAYS
) -> DataStreamWriter:
    """Build a writer that tracks each user's monthly visit days and the date they reached ``min_days``.

    The state per user and calendar month is a single integer bitmap, regardless of visit count.
    """
    pin_parameters(table, min_days=min_days)
    user_months = (
        visits.filter(all_not_null("user_id", "visit_date"))
        .groupBy("user_id", month_of("visit_date").alias("visit_month"))
        .agg(day_bitmap("visit_date").alias("days"))
        .select(
            "user_id",
            "visit_month",
            day_count(col("days")).alias("visit_days"),
            nth_day(col("days"), col("visit_month"), min_days).alias("active_since"),
        )
    )
    return build_upsert_writer(user_months, table, ["user_id", "visit_month"])


def build_daily_outcomes_writer(
    raw_visits: DataFrame,
    filtered_visits: DataFrame,
    table: StoredTable,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataStreamWriter:
    """Build a writer that counts both streams' total and late stops by UTC received date, outcome and rule."""
    pin_parameters(table, late_after_days=late_after_days)
    key_columns = ["received_date", "outcome", "filtered_rule"]
    delay_days = datediff("received_date", to_date("arrival_local"))
    daily_counts = (
        all_stops(raw_visits, filtered_visits)
        .withColumn("received_date", utc_date("received_utc"))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("visit_count"),
            count_if(delay_days > late_after_days).alias("late_count"),
        )
    )
    return build_upsert_writer(daily_counts, table, key_columns)


def stream_brand_weekly_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly distinct visit counts per brand and the curated brand flag."""
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/live_brand_weeks")
    visits = stream_table(spark, data_dir, "visits", files_per_batch)
    top_brand_list = read_table(spark, data_dir, "top_brand_list")
    run_available_now(spark, build_weekly_visits_writer(visits, top_brand_list, table))
    return table.read()


def stream_user_monthly_days(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = MIN_ACTIVE_DAYS,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each user's visit days per month and the date they became active."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_user_months"
    table = StoredTable(spark, path, month_column="visit_month")
    visits = stream_table(spark, data_dir, "visits", files_per_batch)
    run_available_now(spark, build_visit_days_writer(visits, table, min_days))
    return table.read()


def stream_daily_rejections(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_days: int = LATE_AFTER_DAYS,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor registered, rejected and late stops per day and filter rule across both streams."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/live_daily_outcomes"
    )
    raw_visits = stream_table(spark, data_dir, "raw_visits", files_per_batch)
    filtered_visits = stream_table(spark, data_dir, "filtered_visits", files_per_batch)
    run_available_now(
        spark,
        build_daily_outcomes_writer(
            raw_visits, filtered_visits, table, late_after_days
        ),
    )
    return table.read()
