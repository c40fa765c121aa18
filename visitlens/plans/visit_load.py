"""Load valid visits into a table partitioned by month and quarantine the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    when,
    xxhash64,
)

from visitlens.functions.dates import month_of, utc_date
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import (
    checkpoint_to_shared_dir,
    materialize_to_parquet,
    resolve_output_dir,
)

LOADED_TABLE = "loaded_visits"
QUARANTINE_TABLE = "quarantined_visits"


def file_position() -> Column:
    """Return a row's Parquet file position, unique among duplicates and stable across retries."""
    file_hash = xxhash64("_metadata.file_path").alias("file")
    return struct(file_hash, col("_metadata.row_index").alias("row"))


def with_load_status(visits: DataFrame, position: Column) -> DataFrame:
    """Add a ``status`` column, set by the first matching rule.

    - 'no_user': the user id is null.
    - 'no_date': the visit date, week or month is null.
    - 'wrong_bucket': the visit date falls outside its week or month.
    - 'repeat': a valid row with the same visit id was loaded earlier.
    - 'loaded': all other rows.

    ``position`` must be unique per row; it breaks ties within a load. The first row per id is
    found by aggregation, since a window would sort all its duplicates in one task. Only ids with
    duplicates are joined back.
    """
    in_month = col("visit_month") == month_of("visit_date")
    in_week = datediff("visit_date", "visit_week").between(0, 6)
    reject_reason = (
        when(~all_not_null("user_id"), "no_user")
        .when(~all_not_null("visit_date", "visit_week", "visit_month"), "no_date")
        .when(~(in_month & in_week), "wrong_bucket")
    )
    load_order = struct("loaded_utc", position.alias("position"))
    validated = visits.withColumns({"fault": reject_reason, "arrival": load_order})
    valid_load_order = when(col("fault").isNull(), col("arrival"))
    duplicate_ids = materialize_to_parquet(
        validated.groupBy("visit_id")
        .agg(F.min(valid_load_order).alias("first_arrival"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    status = when(col("arrival") != col("first_arrival"), "repeat").otherwise("loaded")
    return salted_join_by_count(
        validated, duplicate_ids, "visit_id", "rows", "left"
    ).select(*visits.columns, coalesce("fault", status).alias("status"))


def summarize_load(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count loaded and quarantined rows by UTC load date and status."""
    return (
        loaded.withColumn("status", lit("loaded"))
        .unionByName(quarantined)
        .groupBy(utc_date("loaded_utc").alias("load_date"), "status")
        .agg(count("*").alias("row_count"))
    )


def visit_table_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all visits, load or quarantine each one, and return a summary of row counts.

    Both tables are fully overwritten, so reruns and restarts are idempotent.
    """
    root = resolve_output_dir(spark, out_dir)
    loaded = StoredTable(spark, f"{root}/{LOADED_TABLE}", month_column="visit_month")
    quarantine = StoredTable(spark, f"{root}/{QUARANTINE_TABLE}")

    visits = checkpoint_to_shared_dir(
        with_load_status(read_table(spark, data_dir, "visits"), file_position())
    )
    is_valid = col("status") == "loaded"
    quarantine.replace(visits.filter(~is_valid))
    loaded.replace(visits.filter(is_valid).drop("status"))
    return summarize_load(loaded.read(), quarantine.read())
