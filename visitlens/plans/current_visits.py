"""Maintain the latest record for each registered visit as new deliveries correct earlier ones.

The table is partitioned by the month in which a visit was first received. Corrections arrive soon
after, so a merge rewrites only a few recent partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from visitlens.functions.dates import month_of, utc_date
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import resolve_output_dir

CURRENT_TABLE = "current_raw_visits"
SECOND_DELIVERY_FROM = date(2019, 11, 1)

# A visit's current record is the one that sorts highest on these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "received_utc",
    "dwell_seconds",
    "brand",
    "user_id",
    "arrival_local",
)
_COLUMNS = (
    "visit_id",
    "user_id",
    "brand",
    "arrival_local",
    "dwell_seconds",
    "received_utc",
    "first_received_utc",
)


def current_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the current visits table under ``out_dir``."""
    return StoredTable(spark, f"{out_dir}/{CURRENT_TABLE}", month_column="first_month")


def _get_latest_visits(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("visit_id")
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("current"),
            F.min("first_received_utc").alias("first_received_utc"),
        )
        .select("*", "current.*")
        .select(
            *_COLUMNS, month_of(utc_date("first_received_utc")).alias("first_month")
        )
    )


def merge_delivery(table: StoredTable, delivery: DataFrame) -> None:
    """Upsert a delivery's visits into the table in a single commit.

    The merge uses only max and min aggregates, so it is idempotent and independent of delivery
    order.
    """
    incoming = delivery.withColumn("first_received_utc", col("received_utc")).select(
        *_COLUMNS
    )
    if not table.months():
        table.replace(_get_latest_visits(incoming))
        return
    # IDs increase over time, so filtering on their range lets the scan skip most historical files.
    ids = incoming.select("visit_id")
    min_id, max_id = ids.agg(F.min("visit_id"), F.max("visit_id")).first()
    in_range = table.read().filter(col("visit_id").between(min_id, max_id))
    matched = in_range.join(ids.distinct(), "visit_id", "left_semi")
    incoming_months = incoming.select(
        month_of(utc_date("received_utc")).alias("first_month")
    )
    affected_months = table.months_in(
        matched.select("first_month").union(incoming_months)
    )
    versions = table.read(affected_months).select(*_COLUMNS).unionByName(incoming)
    table.replace_months(_get_latest_visits(versions), affected_months)


def raw_visit_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    second_delivery_from: date = SECOND_DELIVERY_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the latest record per visit from the earlier months, then upsert the later months."""
    raw_visits = read_table(spark, data_dir, "raw_visits")
    table = current_table(spark, resolve_output_dir(spark, out_dir))
    is_second_delivery = col("shard_month") >= second_delivery_from
    merge_delivery(table, raw_visits.filter(~is_second_delivery))
    merge_delivery(table, raw_visits.filter(is_second_delivery))
    return table.read().select(*_COLUMNS)
