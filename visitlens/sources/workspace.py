"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from visitlens.sources import files

Store = Callable[[DataFrame], DataFrame]

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate data.

    The directory must be configured except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="visitlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        str(out_dir) if out_dir else f"{get_shared_dir(spark)}/visitlens-{uuid4().hex}"
    )


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared directory.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics
    for join planning. The table is deleted when the enclosing :func:`scratch_space` exits or, if
    there is none, by the shared directory's retention policy.
    """
    return _write_and_read_parquet(_scratch_dir.get(), rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Delete on exit all tables written by :func:`materialize_to_parquet` within this context.

    Yields a function that preserves a result by materializing it in the enclosing scope. All other
    tables go to a scratch directory created for this context, and only that directory is deleted.
    """
    outer_dir = _scratch_dir.get()
    folder = resolve_output_dir(spark, None)
    fs, scratch_path = files.locate(spark, folder)
    fs.mkdirs(scratch_path)
    _scratch_dir.set(folder)
    try:
        yield partial(_write_and_read_parquet, outer_dir)
    finally:
        _scratch_dir.set(outer_dir)
        fs.delete(scratch_path, True)


def _write_and_read_parquet(folder: str | None, rows: DataFrame) -> DataFrame:
    path = f"{resolve_output_dir(rows.sparkSession, folder)}/{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
