"""Publish each monthly-sharded source as one partitioned table instead of one table per month."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, count_distinct, date_format, lit

from visitlens.functions.dates import month_start
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import filter_month_partition, read_table
from visitlens.sources.workspace import resolve_output_dir

MONTHLY_SOURCES = ("raw_visits", "filtered_visits", "surveys", "survey_responses")


def published_table(spark: SparkSession, out_dir: str, source: str) -> StoredTable:
    """Return a source's published table. Its ``read([month])`` scans only that partition."""
    return StoredTable(
        spark, f"{out_dir}/{source}", month_column="shard_month", in_time_order=True
    )


def publish_all(rows: DataFrame, table: StoredTable) -> None:
    """Overwrite the published table with all months of a source."""
    table.replace(rows)


def publish_month(rows: DataFrame, table: StoredTable, month: date) -> None:
    """Overwrite one month's partition from the source, leaving other partitions unchanged."""
    table.replace_months(filter_month_partition(rows, month), [month_start(month)])


def summarize_monthly_tables(published: dict[str, DataFrame]) -> DataFrame:
    """Count rows and distinct users per table and month."""
    combined = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(source).alias("source_table"), "shard_month", "user_id")
            for source, df in published.items()
        ),
    )
    monthly_name = concat("source_table", date_format("shard_month", "_yyyyMM"))
    return combined.groupBy("source_table", "shard_month").agg(
        monthly_name.alias("monthly_name"),
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
    )


def _publish(
    spark: SparkSession, data_dir: str, out_dir: str, source: str, month: date | None
) -> DataFrame:
    table = published_table(spark, out_dir, source)
    if month:
        publish_month(read_table(spark, data_dir, source), table, month)
        return table.read()
    publish_all(read_table(spark, data_dir, source), table)
    if latest_month := max(table.months() - {None}, default=None):
        refreshed = filter_month_partition(
            read_table(spark, data_dir, source), latest_month
        )
        if refreshed.count() != table.read([latest_month]).count():
            publish_month(refreshed, table, latest_month)
    return table.read()


def monthly_tables_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the four monthly sources partitioned by month, and return a per-partition summary.

    If ``month`` is given, only that partition is overwritten; otherwise all are. The latest month
    can receive new rows during a long full load, so it is republished if its row count has changed.
    """
    output_root = resolve_output_dir(spark, out_dir)
    futures = {}
    with ThreadPoolExecutor(len(MONTHLY_SOURCES)) as pool:
        for source in MONTHLY_SOURCES:
            # Wrap once per source so threads don't share Spark local properties.
            publish = inheritable_thread_target(spark)(_publish)
            futures[source] = pool.submit(
                publish, spark, data_dir, output_root, source, month
            )
    return summarize_monthly_tables(
        {source: future.result() for source, future in futures.items()}
    )
