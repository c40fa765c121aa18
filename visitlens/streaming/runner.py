"""Helpers for starting streaming queries, and sinks that write to stored tables.

On restart, Spark replays the last uncommitted micro-batch. Every sink here is idempotent, which
gives the jobs exactly-once semantics.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitlens.operators.updates import upsert, null_safe_anti_join
from visitlens.sources import files
from visitlens.sources.stored import StoredTable
from visitlens.sources.workspace import checkpoint_to_shared_dir

BatchSink = Callable[[DataFrame, int], None]

# State grows without bound when there is no watermark. RocksDB keeps it on disk instead of the
# heap, and changelog checkpointing persists only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session config overrides it.

    The query copies the config at startup, so the session's original config is restored afterwards.
    """
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in _STATE_STORE_CONFIG.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop the query."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def pin_parameters(table: StoredTable, **parameters: object) -> None:
    """Record a table's parameters on the first run, and raise ``ValueError`` if they later change."""
    path = f"{table.path}/parameters"
    requested = ", ".join(f"{name}={value}" for name, value in parameters.items())
    if not files.exists(table.spark, path):
        files.publish_text(table.spark, path, requested)
    elif (pinned := files.read_text(table.spark, path)) != requested:
        raise ValueError(
            f"{table.path} was started with {pinned}; use a new folder for {requested}"
        )


def build_batch_writer(
    updates: DataFrame, table: StoredTable, apply: BatchSink
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``apply`` with each micro-batch and its id.

    The checkpoint is stored in the table's directory because neither is valid without the other.
    """
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .foreachBatch(apply)
    )


def computed_once(apply: BatchSink) -> BatchSink:
    """Wrap a sink to checkpoint each micro-batch, so reusing the batch does not repeat state updates.

    Caching is not enough: if a plan references a batch twice, only one reference hits the cache.
    Empty batches are still evaluated to commit the state, but are not passed to ``apply``.
    """

    def with_checkpoint(batch: DataFrame, batch_id: int) -> None:
        checkpointed_batch = checkpoint_to_shared_dir(batch)
        if not checkpointed_batch.isEmpty():
            apply(checkpointed_batch, batch_id)

    return with_checkpoint


def get_input_log(table: StoredTable) -> StoredTable:
    """Return the log of past input for the stream that writes ``table``, partitioned by ``month``."""
    return StoredTable(
        table.spark, f"{table.path}/input", month_column="month", in_time_order=True
    )


def append_batch_idempotently(
    table: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch, unless a previous attempt already committed the same ``batch_id``."""
    label = f"batch {batch_id}"
    if label not in table.labels():
        table.append(batch, [label])


def build_upsert_writer(
    updates: DataFrame, table: StoredTable, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts by key. The key must include the month partition column, if any."""
    table.create_if_absent(updates.schema)

    @computed_once
    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        if table.month_column:
            table.replace_months(
                upsert(table.read(table.months_in(batch)), batch, key_columns)
            )
        else:
            table.replace(upsert(table.read(), batch, key_columns).hint("rebalance"))

    return build_batch_writer(updates, table, process_batch)


def build_deduplicated_log_writer(
    events: DataFrame, table: StoredTable, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that appends the first row per key to a table partitioned by a month in that key."""
    table.create_if_absent(events.schema)

    @computed_once
    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        table.append(
            null_safe_anti_join(batch, table.read(table.months_in(batch)), key_columns)
        )

    return build_batch_writer(events, table, process_batch)
