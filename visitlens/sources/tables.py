"""Readers for the input tables, which are stored in one folder as ``<table>.parquet``.

Each table may be a single file or a folder of files, optionally partitioned.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitlens.functions.dates import month_start
from visitlens.sources import files
from visitlens.sources.schemas import PANEL_TABLES, SCHEMAS, get_schema_ddl


class SchemaError(ValueError):
    """Raised when an input table column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against a table's schema and select only the schema's columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"table {table}: {'; '.join(mismatches)}")
    return df if df.columns == list(SCHEMAS[table]) else df.select(*SCHEMAS[table])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table, failing on a missing column or type mismatch.

    The schema is validated rather than passed to the reader, because Spark would fill a missing
    column with nulls and silently produce incorrect reports.
    """
    return enforce_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def filter_month_partition(df: DataFrame, month: date) -> DataFrame:
    """Filter a month-partitioned source to one month, pruning the other partitions."""
    return df.filter(col("shard_month") == month_start(month))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up newly added files."""
    path = f"{data_dir}/{table}.parquet"
    if not files.is_folder(spark, path) or files.list_folder(spark, path):
        read_table(spark, data_dir, table)
    if not files.is_folder(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table as a temporary view of the same name for ``spark.sql``."""
    for table in SCHEMAS:
        if table in PANEL_TABLES or files.exists(spark, f"{data_dir}/{table}.parquet"):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
