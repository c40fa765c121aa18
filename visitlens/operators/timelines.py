"""Skew-aware operators over each key's time-ordered rows.

A window partitioned by key would send the whole history of a hot key, such as a shared demo
account, to one task. These operators split hot-key rows into equally sized range partitions, even
if they all share one timestamp. The ranges are processed in parallel and combined using one summary
row per key and range. All other rows are shuffled only once.

The ``hot`` keys are detected by sampling unless provided. They never affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, spark_partition_id, struct

from visitlens.functions.measures import all_not_null
from visitlens.operators.skew import hot_keys, is_hot
from visitlens.sources.workspace import checkpoint_to_shared_dir


def _with_range_partition_id(
    hot_df: DataFrame, hot: Sequence, *order_by: Column | str
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``_stretch``.

    Spark picks range boundaries by sampling, so a checkpoint keeps them stable for later uses.
    """
    if not hot:
        return hot_df.withColumn("_stretch", lit(0))
    partitioned = hot_df.repartitionByRange(*order_by)
    return checkpoint_to_shared_dir(
        partitioned.withColumn("_stretch", spark_partition_id())
    )


def consecutive_pairs(
    df: DataFrame,
    *,
    key: str,
    time: str,
    values: Sequence[str],
    hot: Sequence | None = None,
) -> DataFrame:
    """Return a ``(source, target)`` row for each pair of consecutive points in a key's history.

    A point is a struct of the wall-clock ``time`` and ``values``, ordered by those fields. Points
    are deduplicated, and rows with a null key, time or value are dropped.
    """
    points = df.filter(all_not_null(key, time, *values)).select(key, time, *values)
    hot = hot_keys(df, key) if hot is None else hot
    is_hot_key = is_hot(key, hot)
    hot_df = _with_range_partition_id(
        points.filter(is_hot_key).distinct(), hot, key, time, *values
    )
    point = struct(time, *values)

    prev_point = lag(point).over(
        Window.partitionBy(key, "_stretch").orderBy(time, *values)
    )
    in_range_pairs = (
        points.filter(~is_hot_key)
        .unionByName(hot_df, allowMissingColumns=True)
        .select(prev_point.alias("source"), point.alias("target"))
    )
    prev_range_end = lag("last").over(Window.partitionBy(key).orderBy("_stretch"))
    boundary_pairs = (
        hot_df.groupBy(key, "_stretch")
        .agg(F.min(point).alias("target"), F.max(point).alias("last"))
        .select(prev_range_end.alias("source"), "target")
    )
    return in_range_pairs.unionByName(boundary_pairs).filter(
        col("source") != col("target")
    )


def as_of_join(
    events: DataFrame,
    records: DataFrame,
    *,
    key: str,
    event_time: str,
    record_time: str,
    values: Sequence[str],
    name: str,
    hot: Sequence | None = None,
) -> DataFrame:
    """Join each event to the latest record with the same key at or before the event time.

    The match is added as a struct ``name`` of ``record_time`` and ``values``, or null if there is
    none. Ties are broken by the greatest ``values``, in order, with nulls lowest. Null keys and
    times never match. Both times are instants. Duplicate events may be collapsed into one row; the
    added ``copies`` column holds the number of events each row represents.

    Events and records are unioned into one timeline rather than joined pairwise, so the cost stays
    linear when a key is hot on both sides.
    """
    record = struct(record_time, *values).alias(name)
    event_rows = events.select(
        key, col(event_time).alias("_time"), struct("*").alias("_event")
    )
    record_rows = records.select(key, col(record_time).alias("_time"), record)
    timeline = event_rows.unionByName(
        record_rows.filter(all_not_null(key, "_time")), allowMissingColumns=True
    )
    hot = hot_keys(timeline, key) if hot is None else hot
    is_hot_key = is_hot(key, hot)
    is_event = col("_event").isNotNull()
    row_count = count("*").alias("copies")
    hot_counts = timeline.filter(is_hot_key).groupBy(*timeline.columns).agg(row_count)
    hot_df = _with_range_partition_id(
        hot_counts, hot, key, "_time", is_event, "_event", name
    )

    # Carry the latest prior record forward into each range. Its _time is null, so it sorts first.
    preceding = (
        Window.partitionBy(key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        hot_df.groupBy(key, "_stretch")
        .agg(F.max(name).alias(name))
        .withColumn(name, F.max(name).over(preceding))
    )

    running_window = (
        Window.partitionBy(key, "_stretch")
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.filter(~is_hot_key)
        .withColumn("copies", lit(1))
        .unionByName(hot_df, allowMissingColumns=True)
        .unionByName(carried_forward, allowMissingColumns=True)
        .withColumn(name, F.max(name).over(running_window))
        .filter(is_event)
        .select("_event.*", name, "copies")
    )
