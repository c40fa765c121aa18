"""Handle skew from hot keys and duplicates that adaptive query execution (AQE) cannot split."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 5000

_SAMPLE_FRACTION = 0.01


def hot_keys(df: DataFrame, key: str, count_col: str | None = None) -> list:
    """Return the top ``MAX_HOT_KEYS`` keys among those with about ``MIN_HOT_ROWS`` rows or more.

    Any other key is infrequent or accounts for at most about 0.1% of the rows. The keys are
    estimated from a sample, so use them only to choose between strategies with the same result.
    For pre-aggregated input, the row counts in ``count_col`` are summed instead of sampling.
    """
    if count_col is None:
        counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
        min_count = MIN_HOT_ROWS * _SAMPLE_FRACTION
    else:
        counts = df.groupBy(key).agg(F.sum(count_col).alias("count"))
        min_count = MIN_HOT_ROWS
    top_keys = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def is_hot(key: str, hot: Sequence) -> Column:
    """Return a non-null predicate for whether a row's key is in ``hot``, which may include None.

    With no hot keys this is a literal, so the optimizer prunes the skew-handling branches.
    """
    if not hot:
        return lit(False)
    non_null_keys = [value for value in hot if value is not None]
    return when(col(key).isNull(), None in hot).otherwise(col(key).isin(non_null_keys))


def repartition_by_key(
    df: DataFrame, key: str, count_col: str, rows_per_task: int
) -> DataFrame:
    """Repartition by ``key``, targeting at most about ``rows_per_task`` rows per partition.

    AQE sizes partitions by compressed bytes, which puts many millions of narrow rows in each task.
    This function instead eagerly counts the rows and samples for hot keys. Duplicate hot-key rows
    are pre-aggregated before the shuffle; ``count_col`` is added with each row's input row count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / rows_per_task))
    is_hot_key = is_hot(key, hot_keys(df, key))
    hot_df = df.filter(is_hot_key).groupBy(*df.columns).agg(count("*").alias(count_col))
    non_hot_df = df.filter(~is_hot_key).withColumn(count_col, lit(1))
    return non_hot_df.unionByName(hot_df).repartition(num_partitions, key)


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distinguishes exact duplicates and is stable across task retries.

    Rows read directly from Parquet are salted by file name and row index. Other rows fall back to
    the partition ID, which prevents Spark from pushing later filters down past the salt.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return spark_partition_id()
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return spark_partition_id()
    return xxhash64(metadata["file_name"], metadata["row_index"])


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a streaming DataFrame.

    Unlike a batch ``distinct``, streaming deduplication has no map-side aggregation, so all
    duplicates of a row would be shuffled to one task. Each Arrow batch is therefore deduplicated
    first. It is also sorted, since shuffle data compresses better when similar rows are adjacent,
    so put low-cardinality columns first.
    """
    sort_keys = [(column, "ascending") for column in df.columns]

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).sort_by(sort_keys).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
