"""Build the weekly brand visit tables, update their flags and refresh them incrementally."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from visitlens.defaults import TOP_BRANDS
from visitlens.operators.updates import update, update_matching
from visitlens.reports.top_brands import (
    flag_curated_brands,
    visits_per_stored_week,
    weekly_by_industry_rank,
    weekly_by_volume,
)
from visitlens.sources.sinks import preview
from visitlens.sources.stored import StoredTable, save_snapshot
from visitlens.sources.tables import read_table, read_tables
from visitlens.sources.workspace import resolve_output_dir

VOLUME_TABLE = "brand_visits_per_week"
FLAGGED_TABLE = "top_brands_visits_per_week"
COUNTS_TABLE = "brand_weekly_counts"

NEW_LOAD_FROM = datetime(2019, 11, 1, tzinfo=UTC)


def recompute_flags(weekly: StoredTable, top_brand_list: DataFrame) -> DataFrame:
    """Recompute all flags from the brand list in one update, and return the updated table."""
    weekly.replace(flag_curated_brands(weekly.read(), top_brand_list))
    return weekly.read()


def reset_then_set_flags(weekly: StoredTable, top_brand_list: DataFrame) -> DataFrame:
    """Clear all flags, then flag the listed brands, and return the updated table.

    Neither update depends on the existing flags, so both are safe to rerun after an interruption.
    """
    weekly.replace(update(weekly.read(), "top_brands", lit(0)))
    weekly.replace(
        update_matching(weekly.read(), "top_brands", lit(1), top_brand_list, "brand")
    )
    return weekly.read()


def merge_load(target: StoredTable, new_visits: DataFrame, load_id: str) -> None:
    """Upsert one load of visits into the stored weekly counts, without reading earlier visits.

    ``load_id`` is committed atomically with the counts, and a load that was already merged is
    skipped. Each row also records the latest load's ``added_visits`` and ``merge_action``.
    """
    merged_loads = target.labels()
    if load_id in merged_loads:
        return
    counts = visits_per_stored_week(new_visits, "added").withColumn(
        "before", lit(0).cast("long")
    )
    if merged_loads:
        stored = target.read().select(
            "brand", "visit_week", col("weekly_visits").alias("before")
        )
        counts = counts.unionByName(stored.withColumn("added", lit(0)))
    previous, added = F.sum("before"), F.sum("added")
    action = (
        when(previous == 0, "inserted")
        .when(added > 0, "updated")
        .otherwise("unchanged")
    )
    merged = counts.groupBy("brand", "visit_week").agg(
        (previous + added).alias("weekly_visits"),
        added.alias("added_visits"),
        action.alias("merge_action"),
    )
    target.replace(merged, [*merged_loads, load_id])


def _store_by_industry_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StoredTable:
    weekly = weekly_by_industry_rank(*read_tables(spark, data_dir, "visits", "brands"))
    return save_snapshot(weekly, FLAGGED_TABLE, out_dir)


def brand_weekly_top_by_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = TOP_BRANDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write weekly brand visits, flagging the all-time most visited brands, and print ten rows."""
    weekly = weekly_by_volume(
        *read_tables(spark, data_dir, "visits_history", "visits"), top
    )
    return preview(save_snapshot(weekly, VOLUME_TABLE, out_dir).read())


def brand_weekly_top_by_rank(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write weekly brand visits, flagging the brands with an industry rank, and print ten rows."""
    return preview(_store_by_industry_rank(spark, data_dir, out_dir).read())


def reflag_in_one_update(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the weekly brand table, then recompute all its flags from the curated list."""
    weekly = _store_by_industry_rank(spark, data_dir, out_dir)
    return recompute_flags(weekly, read_table(spark, data_dir, "top_brand_list"))


def reflag_reset_then_set(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the weekly brand table, clear its flags, then flag the curated brands."""
    weekly = _store_by_industry_rank(spark, data_dir, out_dir)
    return reset_then_set_flags(weekly, read_table(spark, data_dir, "top_brand_list"))


def brand_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    new_load_from: datetime = NEW_LOAD_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Write weekly brand counts from earlier loads, then incrementally merge newer visits."""
    visits = read_table(spark, data_dir, "visits")
    target = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/{COUNTS_TABLE}")
    is_new = col("loaded_utc") >= new_load_from
    load_filters = {f"before {new_load_from}": ~is_new, f"from {new_load_from}": is_new}
    if unknown_loads := set(target.labels()) - set(load_filters):
        raise ValueError(
            f"{target.path} holds loads that would be counted twice: {unknown_loads}"
        )
    for load_id, condition in load_filters.items():
        merge_load(target, visits.filter(condition), load_id)
    return target.read()
