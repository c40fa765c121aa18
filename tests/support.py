"""Helpers for building small tables and for comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from visitlens.catalog import Job, get_sql_definition
from visitlens.sources import files
from visitlens.sources.schemas import SCHEMAS

# Disable automatic broadcast joins and adaptive query execution so neither can mask key skew.
UNOPTIMIZED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_ids = itertools.count(1_000_000)

day = date.fromisoformat
local = datetime.fromisoformat


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as a timezone-aware UTC datetime."""
    return local(text).replace(tzinfo=UTC)


def visit(user: int | None, brand: str | None, arrived_at: str, **overrides) -> dict:
    """Build a valid row for the clean visit tables from a local date or time, with a unique id."""
    arrival = local(arrived_at)
    return {
        "visit_id": next(_ids),
        "user_id": user,
        "brand": brand,
        "visit_date": arrival.date(),
        "visit_week": arrival.date() - timedelta(days=arrival.weekday()),
        "visit_month": arrival.date().replace(day=1),
        "platform": 2,
        "app_id": 1,
        "sdk_version": 1,
        "arrival_local": arrival,
        "loaded_utc": utc(arrived_at),
        **overrides,
    }


def stop(user: int | None, brand: str | None, received: str, **overrides) -> dict:
    """Build a row for the registered or rejected stop tables, with a unique id."""
    return {
        "visit_id": next(_ids),
        "user_id": user,
        "brand": brand,
        "arrival_local": local(received),
        "received_utc": utc(received),
        "shard_month": local(received).date().replace(day=1),
        **overrides,
    }


def offer(user: int | None, offered_at: str, *outcomes: str, **overrides) -> dict:
    """Build a survey row with a unique id and a timestamp for each given outcome."""
    return {
        "survey_id": next(_ids),
        "user_id": user,
        "app_id": 1,
        "loi": 6,
        "offered_timestamp_utc": utc(offered_at),
        "shard_month": local(offered_at).date().replace(day=1),
        **{f"{outcome}_timestamp_utc": utc(offered_at) for outcome in outcomes},
        **overrides,
    }


def response(
    survey: int | None,
    user: int | None,
    answer: str | None,
    answered_at: str,
    **overrides,
):
    """Build a survey response row for the gender question."""
    return {
        "survey_id": survey,
        "user_id": user,
        "question": "What is your gender?",
        "answer_id": answer,
        "survey_platform": "Typeform",
        "answered_timestamp_utc": utc(answered_at),
        "shard_month": local(answered_at).date().replace(day=1),
        **overrides,
    }


def append_rows(data_dir: str | Path, table: str, new_rows: Iterable[dict]) -> None:
    """Append rows to an input table as one Parquet file. Missing columns default to null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table].items()
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(new_rows), schema),
        table_dir / f"{next(_ids)}.parquet",
    )


def input_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_non_null_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table, dropping rows where any of them is null."""
    return ordered_rows(
        pq.read_table(f"{data_dir}/{table}.parquet").select(columns).drop_null()
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.sql("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, sorted with nulls last."""
    return _sort_rows(ordered_rows(result))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = rows(result)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            is_match = len(row) == len(expected_row) and all(
                map(_values_match, row, expected_row)
            )
            assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, job: Job, data_dir: str) -> None:
    """Assert that a result's schema and rows match the output of the job's SQL definition."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, "instant" if getattr(field.type, "tz", None) else field.type)
            for field in table.schema
        ]

    actual = _to_arrow(result)
    expected = run_sql(data_dir, get_sql_definition(job))
    assert normalize_schema(actual) == normalize_schema(
        expected
    ), f"{normalize_schema(actual)} != {normalize_schema(expected)}"
    assert_rows(actual, ordered_rows(expected))


def exact_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank for (source, target, weight) edges by solving the balance equations."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport_probs
            ),
        )
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Inject a job failure just before, or ``after``, the ``number``-th table commit."""
    original_publish = files.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise SimulatedJobFailure(path)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        yield


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final adaptive physical plan, including subqueries."""
    df.collect()
    final_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            final_lines.append(line)
    return "\n".join(final_lines)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing an executor by discarding all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
