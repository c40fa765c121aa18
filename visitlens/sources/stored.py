"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and cannot read
from the table it is overwriting. Instead, each change writes Parquet to a new folder and then
commits a small manifest listing the folders in the new version::

    <path>/data/write=<id>/[<month column>=<date>/]part-....parquet
    <path>/versions/<number>.json

If a job fails before committing, the previous version stays current. Files are never deleted, so
a DataFrame read earlier stays valid. Concurrent writers are not supported.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from visitlens.sources import files
from visitlens.sources.workspace import resolve_output_dir

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    labels: Sequence[str] = ()


def _parse_partition_month(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    If ``month_column`` is set, the table is partitioned by that date column, and individual months
    can be read or overwritten. Rows are rebalanced by month to avoid small files, unless
    ``in_time_order`` indicates they are already ordered by time. If ``view`` is set, a temporary
    view with that name is refreshed after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        month_column: str | None = None,
        in_time_order: bool = False,
        view: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.month_column = month_column
        self.in_time_order = in_time_order
        self.view = view
        self._latest_seen = _Version()

    def labels(self) -> list[str]:
        """Return the current version's labels, which jobs use to detect completed work."""
        return list(self._current().labels)

    def months(self) -> set[date | None]:
        """Return the month partitions that contain data."""
        return {_parse_partition_month(folder) for folder in self._current().folders}

    def months_in(self, df: DataFrame) -> set[date | None]:
        """Return the distinct months in ``df``; their low cardinality makes collecting safe."""
        return {month for (month,) in df.select(self.month_column).distinct().collect()}

    def read(self, months: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current version. Given ``months``, prune other partitions before listing files."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = version.folders
        if months is not None:
            target_months = set(months)
            folders = [
                folder
                for folder in folders
                if _parse_partition_month(folder) in target_months
            ]
        reader = self.spark.read.schema(
            StructType([*schema, StructField("write", StringType())])
        )
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        version = self._current()
        if version.schema is None:
            self._commit(version, schema, folders=[], labels=[])

    def replace(self, df: DataFrame, labels: Sequence[str] = ()) -> None:
        """Atomically overwrite all rows and labels. ``df`` may be derived from this table."""
        self._commit(self._current(), df.schema, self._write(df), labels)

    def append(self, df: DataFrame, labels: Sequence[str] = ()) -> None:
        """Atomically append rows and replace the labels."""
        version = self._current()
        self._commit(version, df.schema, [*version.folders, *self._write(df)], labels)

    def replace_months(self, df: DataFrame, months: Iterable[date | None] = ()) -> None:
        """Overwrite the month partitions present in ``df``, and drop any others in ``months``."""
        version = self._current()
        new_folders = self._write(df)
        replaced_months = {*months, *map(_parse_partition_month, new_folders)}
        retained_folders = [
            folder
            for folder in version.folders
            if _parse_partition_month(folder) not in replaced_months
        ]
        self._commit(version, df.schema, retained_folders + new_folders, version.labels)

    def superseded_folders(self) -> list[str]:
        """List data folders the current version does not reference, for retention cleanup."""
        active_folders = {
            folder.partition("/")[0] for folder in self._current().folders
        }
        all_folders = files.list_folder(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _current(self) -> _Version:
        """Return the latest version. Streams create thousands, so list them only the first time."""
        version_number = self._latest_seen.number
        if not version_number and (
            names := files.list_folder(self.spark, f"{self.path}/versions")
        ):
            version_number = int(names[-1].removesuffix(".json"))
        while files.exists(self.spark, self._version_file(version_number + 1)):
            version_number += 1
        if version_number != self._latest_seen.number:
            manifest_json = files.read_text(
                self.spark, self._version_file(version_number)
            )
            self._latest_seen = _Version(**json.loads(manifest_json))
        return self._latest_seen

    def _write(self, df: DataFrame) -> list[str]:
        write_folder = f"write={uuid4().hex}"
        output_path = f"{self.path}/data/{write_folder}"
        if self.month_column is None:
            df.write.parquet(output_path)
            return [write_folder]
        if not self.in_time_order:
            # Unlike a repartition, a rebalance splits a skewed month across multiple tasks.
            df = df.hint("rebalance", self.month_column)
        df.write.partitionBy(self.month_column).parquet(output_path)
        return [
            f"{write_folder}/{month}"
            for month in files.list_folder(self.spark, output_path)
        ]

    def _commit(
        self,
        base_version: _Version,
        schema: StructType,
        folders: Sequence[str],
        labels: Sequence[str],
    ) -> None:
        version = _Version(base_version.number + 1, schema.jsonValue(), folders, labels)
        manifest_path = self._version_file(version.number)
        files.publish_text(self.spark, manifest_path, json.dumps(asdict(version)))
        if self.view:
            self.read().createOrReplaceTempView(self.view)


def save_snapshot(df: DataFrame, name: str, out_dir: str | None = None) -> StoredTable:
    """Materialize ``df`` as the table ``name``, isolating it from later changes to its inputs.

    This session can query the temporary view ``name``; others can read ``<out_dir>/<name>``.
    """
    spark = df.sparkSession
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/{name}", view=name
    )
    table.replace(df)
    return table
