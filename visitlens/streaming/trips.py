"""Sessionize each user's visits into trips: sequences of visits separated by short gaps.

A late visit can merge two trips, and the merged trip's distinct visit and brand counts cannot be
derived from the original counts. A session window would have to hold every visit and brand in one
state value, which is unbounded for a continuously active account. Instead, stops are logged to a
table partitioned by month. Each micro-batch rebuilds only the trips near its stops and overwrites
only the partitions in which a trip has changed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    explode,
    floor,
    lag,
    lit,
    make_ym_interval,
    pmod,
    sequence,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from visitlens.functions.dates import month_of, wall_clock_minute
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import salted_join
from visitlens.operators.skew import hot_keys, is_hot
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import stream_table
from visitlens.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir
from visitlens.streaming.runner import (
    append_batch_idempotently,
    build_batch_writer,
    run_available_now,
    get_input_log,
    pin_parameters,
)

MAX_GAP_MINUTES = 60

_NUM_SALT_BUCKETS = 1024


def _to_month(local_time: Column | str) -> Column:
    return month_of(to_date(local_time))


def _with_trip_start(
    spans: DataFrame, start_column: str, end_column: str, gap: timedelta
) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(start_column)
    is_same_trip = col(start_column) <= lag(end_column).over(user_window) + gap
    new_trip_start = when(is_same_trip, None).otherwise(col(start_column))
    return spans.withColumn("trip_start", new_trip_start).withColumn(
        "trip_start", F.max("trip_start").over(user_window)
    )


def _aggregate_trips(stops: DataFrame, brand_count: Column) -> DataFrame:
    return stops.groupBy("user_id", "trip_start").agg(
        F.max("arrival_local").alias("trip_end"),
        count_distinct("visit_id").alias("stops"),
        brand_count.cast("long").alias("brand_count"),
    )


def sessionize_trips(
    stops: DataFrame, hot_users: Sequence[int], gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Group timestamped stops into trips, splitting at wall-clock gaps longer than ``gap_minutes``.

    ``hot_users`` have too many stops to sort in one task, so their stops are grouped into time
    buckets as wide as the gap. All stops in a bucket share a trip, so only the buckets need sorting.
    The join back to the stops is salted because a stuck clock can put them all in one bucket.
    """
    is_hot_user = is_hot("user_id", hot_users)
    gap = timedelta(minutes=gap_minutes)
    regular_user_stops = _with_trip_start(
        stops.filter(~is_hot_user), "arrival_local", "arrival_local", gap
    )
    time_bucket = floor(wall_clock_minute("arrival_local") / gap_minutes)
    salt = pmod(F.hash("arrival_local", "visit_id", "brand"), lit(_NUM_SALT_BUCKETS))
    bucketed_stops = (
        stops.filter(is_hot_user)
        .distinct()
        .withColumns({"slot": time_bucket, "salt": salt})
    )
    bucket_spans = bucketed_stops.groupBy("user_id", "slot").agg(
        F.min("arrival_local").alias("first"),
        F.max("arrival_local").alias("last"),
        collect_set("salt").alias("salt"),
    )
    bucket_trip_starts = _with_trip_start(
        bucket_spans, "first", "last", gap
    ).withColumn("salt", explode("salt"))
    hot_user_stops = bucketed_stops.join(
        bucket_trip_starts, ["user_id", "slot", "salt"]
    )
    # Regular users have small brand sets, so collect_set avoids the shuffle of a second distinct count.
    return _aggregate_trips(regular_user_stops, size(collect_set("brand"))).unionByName(
        _aggregate_trips(hot_user_stops, count_distinct("brand"))
    )


def _with_end_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", _to_month("trip_end"))


def _collect_monthly_spans_by_user(spans: DataFrame) -> DataFrame:
    """Collect each user's ``spans``: one ``first`` to ``last`` range per ``month`` with new stops."""
    return (
        spans.groupBy("user_id", "month")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("user_id")
        .agg(collect_list(struct("month", "first", "last")).alias("spans"))
    )


def _find_affected_trips(
    new_spans: DataFrame, table: StoredTable, hot_users: Sequence[int], gap: timedelta
) -> DataFrame:
    """Return the stored trips within ``gap`` of a user's new stops, each with its matching ``spans``."""
    first_month, max_trip_start = new_spans.agg(
        _to_month(F.min("first") - gap), F.max("last") + gap
    ).first()
    stored_trips = table.read(month for month in table.months() if month >= first_month)
    starts_in_range = col("trip_start") <= lit(max_trip_start.isoformat()).cast(
        "timestamp_ntz"
    )

    def is_within_gap(span: Column) -> Column:
        return (col("trip_end") + gap >= span.first) & (
            col("trip_start") - gap <= span.last
        )

    return (
        salted_join(
            stored_trips.filter(starts_in_range),
            _collect_monthly_spans_by_user(new_spans),
            "user_id",
            hot=hot_users,
        )
        .withColumn("spans", F.filter("spans", is_within_gap))
        .filter(size("spans") > 0)
    )


def _rebuild_trips(
    new_stops: DataFrame, stop_log: StoredTable, table: StoredTable, gap_minutes: int
) -> None:
    """Recompute the trips affected by ``new_stops``, using only their existing stops and the new ones."""
    arrival_time = col("arrival_local")
    time_bounds = F.min(arrival_time).alias("first"), F.max(arrival_time).alias("last")
    new_spans = checkpoint_to_shared_dir(
        new_stops.groupBy("user_id", "month").agg(*time_bounds)
    )
    hot_users = hot_keys(stop_log.read(stop_log.months_in(new_spans)), "user_id")
    gap = timedelta(minutes=gap_minutes)
    affected_trips = checkpoint_to_shared_dir(
        _find_affected_trips(new_spans, table, hot_users, gap)
    )

    old_spans = affected_trips.select(
        "user_id", explode("spans.month"), "trip_start", "trip_end"
    )
    spans = new_spans.union(old_spans)
    span_months = sequence(
        _to_month("first"), _to_month("last"), make_ym_interval(months=lit(1))
    )
    logged_stops = stop_log.read(
        stop_log.months_in(spans.select(explode(span_months).alias("month")))
    )
    in_span = exists("spans", lambda span: arrival_time.between(span.first, span.last))
    stops = salted_join(
        logged_stops, _collect_monthly_spans_by_user(spans), "user_id", hot=hot_users
    ).filter(in_span)
    rebuilt_trips = checkpoint_to_shared_dir(
        _with_end_month(sessionize_trips(stops.drop("spans"), hot_users, gap_minutes))
    )

    old_trips = affected_trips.select(*rebuilt_trips.columns)
    added_trips = rebuilt_trips.subtract(old_trips)
    removed_trips = old_trips.subtract(rebuilt_trips)
    if changed_months := table.months_in(added_trips.union(removed_trips)):
        unchanged_trips = table.read(changed_months).join(
            removed_trips, ["user_id", "trip_start"], "left_anti"
        )
        table.replace_months(unchanged_trips.unionByName(added_trips), changed_months)


def get_trip_table(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the trips table under ``base_dir``, partitioned by trip end month."""
    return StoredTable(spark, f"{base_dir}/trips", month_column="month")


def build_trips_writer(
    visits: DataFrame, table: StoredTable, gap_minutes: int = MAX_GAP_MINUTES
) -> DataStreamWriter:
    """Build a writer that updates the trips table (see :func:`get_trip_table`) from a visit stream."""
    pin_parameters(table, gap_minutes=gap_minutes)
    stop_log = get_input_log(table)
    stops = visits.filter(all_not_null("user_id", "arrival_local")).select(
        "user_id",
        "arrival_local",
        "visit_id",
        "brand",
        _to_month("arrival_local").alias("month"),
    )
    stop_log.create_if_absent(stops.schema)
    table.create_if_absent(
        _with_end_month(sessionize_trips(stop_log.read([]), [])).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        append_batch_idempotently(stop_log, batch, batch_id)
        if table.months():
            _rebuild_trips(batch, stop_log, table, gap_minutes)
        else:
            logged_stops = stop_log.read()
            table.replace(
                _with_end_month(
                    sessionize_trips(
                        logged_stops, hot_keys(logged_stops, "user_id"), gap_minutes
                    )
                )
            )

    return build_batch_writer(stops, table, process_batch)


def stream_visit_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = MAX_GAP_MINUTES,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally sessionize each user's visits into trips of stops at most ``gap_minutes`` apart."""
    table = get_trip_table(spark, resolve_output_dir(spark, out_dir))
    visits = stream_table(spark, data_dir, "visits", files_per_batch)
    run_available_now(spark, build_trips_writer(visits, table, gap_minutes))
    return table.read().drop("month")
