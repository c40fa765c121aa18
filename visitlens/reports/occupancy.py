"""Brand occupancy by hour of the week, in local wall-clock time.

Visit intervals are split at hour boundaries. Segments for a non-skewed (brand, hour) key are
shuffled once, to one task. Segments for a hot key are aggregated to net arrivals per timestamp
before sorting, so a task sorts only the hour's distinct timestamps, regardless of how many visits
a brand or user has in that hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    extract,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from visitlens.functions.dates import SECONDS_PER_DAY, wall_clock_minute
from visitlens.functions.measures import all_not_null
from visitlens.operators.skew import hot_keys, is_hot
from visitlens.plans.current_visits import PRECEDENCE_COLUMNS
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import checkpoint_to_shared_dir

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_HOURS_FROM_MONDAY_TO_EPOCH = 72


def get_visit_intervals(raw_visits: DataFrame) -> DataFrame:
    """Return the interval of each visit's current record, if complete and a second to a day long.

    ``start`` and ``end`` are in wall-clock microseconds since 1970.
    """
    seconds = extract(lit("second"), "arrival_local")
    start = wall_clock_minute("arrival_local") * 60 * _MICROS_PER_SECOND + (
        seconds * _MICROS_PER_SECOND
    ).cast("long")
    end = start + col("dwell_seconds").cast("long") * _MICROS_PER_SECOND
    return (
        raw_visits.groupBy("visit_id")
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("current"))
        .select("current.*")
        .filter(all_not_null("user_id", "brand", "arrival_local"))
        .filter(col("dwell_seconds").between(1, SECONDS_PER_DAY))
        .select("brand", "user_id", start.alias("start"), end.alias("end"))
    )


def _split_by_hour(intervals: DataFrame) -> DataFrame:
    """Split intervals into one segment per ``hour``, with times relative to that hour's start."""
    hours = sequence(
        floor(col("start") / _MICROS_PER_HOUR),
        floor((col("end") - 1) / _MICROS_PER_HOUR),
    )

    def clamp_to_hour(time_column: str) -> Column:
        return least(
            greatest(col(time_column) - col("hour") * _MICROS_PER_HOUR, lit(0)),
            lit(_MICROS_PER_HOUR),
        )

    return intervals.withColumn("hour", explode(hours)).withColumns(
        {time_column: clamp_to_hour(time_column) for time_column in ("start", "end")}
    )


def _interval_events(parts: DataFrame) -> DataFrame:
    """Emit start (+1) and end (-1) events per segment, omitting end events on the hour boundary."""

    def build_event(time_column: str, delta: int) -> Column:
        return struct(col(time_column).alias("instant"), lit(delta).alias("change"))

    events = array(build_event("start", 1), build_event("end", -1))
    return parts.select("brand", "user_id", "hour", inline(events)).filter(
        col("instant") < _MICROS_PER_HOUR
    )


def _with_running_total(events: DataFrame, *key: str) -> DataFrame:
    """Add ``level``, the running sum of ``change`` per key and hour, including tied timestamps."""
    running_window = Window.partitionBy(*key, "hour").orderBy("instant")
    return events.withColumn("level", F.sum("change").over(running_window))


def _running_totals(events: DataFrame, *key: str) -> DataFrame:
    """Compute the net ``change`` and its running total, ``level``, per key, hour and timestamp."""
    net_changes = events.groupBy(*key, "hour", "instant").agg(
        F.sum("change").alias("change")
    )
    return _with_running_total(net_changes, *key)


def _presence_events(parts: DataFrame) -> DataFrame:
    """Emit arrival (+1) and departure (-1) events per user and hour, merging overlapping visits."""
    is_present = col("level") > 0
    was_present = col("level") > col("change")
    return (
        _running_totals(_interval_events(parts), "brand", "user_id")
        .filter(is_present != was_present)
        .select(
            "brand",
            "user_id",
            "hour",
            "instant",
            when(is_present, 1).otherwise(-1).alias("change"),
        )
    )


def _trim_overlaps(parts: DataFrame) -> DataFrame:
    """Trim time already covered by earlier segments for the same brand, hour and user."""
    user_window = Window.partitionBy("brand", "hour", "user_id").orderBy("start")
    prev_max_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = parts.withColumn("start", greatest("start", prev_max_end))
    return trimmed.filter(col("start") < col("end"))


def _occupancy_counts(parts: DataFrame) -> DataFrame:
    """Return each ``change`` in a brand's occupancy and the resulting ``level``."""
    keyed_segments = parts.withColumn("slot", xxhash64("brand", "hour"))
    is_hot_key = is_hot("slot", hot_keys(keyed_segments, "slot"))
    # Both windows over the non-skewed keys reuse this partitioning, so one shuffle is enough.
    non_skewed = (
        keyed_segments.filter(~is_hot_key).drop("slot").repartition("brand", "hour")
    )
    return _with_running_total(
        _interval_events(_trim_overlaps(non_skewed)).drop("user_id"), "brand"
    ).unionByName(
        _running_totals(_presence_events(keyed_segments.filter(is_hot_key)), "brand")
    )


def hourly_occupancy(raw_visits: DataFrame) -> DataFrame:
    """Compute visitors, dwell time and peak occupancy per brand, weekday (1 is Monday) and hour."""
    segments = _split_by_hour(checkpoint_to_shared_dir(get_visit_intervals(raw_visits)))
    hour_of_week = pmod(col("hour") + _HOURS_FROM_MONDAY_TO_EPOCH, lit(7 * 24)).cast(
        "int"
    )
    group_keys = "brand", hour_of_week.alias("of_week")

    visitor_counts = segments.groupBy(*group_keys).agg(
        count_distinct("user_id").alias("visitors")
    )
    # Each arrival adds the remainder of its hour to the total, and each departure subtracts it.
    presence_micros = F.sum(
        col("change").cast("decimal(20,0)") * (_MICROS_PER_HOUR - col("instant"))
    )
    occupancy_stats = (
        _occupancy_counts(segments)
        .groupBy(*group_keys)
        .agg(
            (presence_micros.cast("double") / _MICROS_PER_SECOND).alias(
                "presence_seconds"
            ),
            F.max("level").alias("peak_visitors"),
        )
    )
    return visitor_counts.join(occupancy_stats, ["brand", "of_week"]).select(
        "brand",
        (col("of_week") / 24 + 1).cast("int").alias("day_of_week"),
        (col("of_week") % 24).alias("hour_of_day"),
        "visitors",
        "presence_seconds",
        "peak_visitors",
    )


def brand_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors, dwell time and peak occupancy per brand and hour of the week."""
    return hourly_occupancy(read_table(spark, data_dir, "raw_visits"))
