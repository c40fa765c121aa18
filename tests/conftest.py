"""Shared fixtures for the Spark session and input directories."""

import os
import random
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_rows, make_dirty_rows
from tests.support import append_rows, input_rows
from visitlens.session import build_session
from visitlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample tables with injected data quality issues, as three files per table."""
    directory = tmp_path_factory.mktemp("rough")
    for table in SCHEMAS:
        dirty_rows = make_dirty_rows(
            table, input_rows(sample_dir, table), random.Random(table)
        )
        for part in range(3):
            append_rows(directory, table, dirty_rows[part::3])
    return str(directory)


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes input tables (empty by default) and returns their directory."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        assert rows_by_table.keys() <= SCHEMAS.keys()
        directory = tmp_path_factory.mktemp("tables")
        for table in SCHEMAS:
            append_rows(directory, table, rows_by_table.get(table, []))
        return str(directory)

    return write_tables


@pytest.fixture(scope="session")
def crowded_dir(tables: Callable[..., str]) -> str:
    return tables(
        **{table: make_edge_case_rows(table, random.Random(table)) for table in SCHEMAS}
    )


@pytest.fixture(scope="session")
def empty_dir(tables: Callable[..., str]) -> str:
    return tables()


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")
