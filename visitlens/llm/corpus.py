"""Helpers for reading corpus tables and adding document columns without shuffling the text."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SLICE_BYTES = 2 << 20
MAX_BROADCAST_ROWS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, backtick-quoted to handle special characters in names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a document, to distinguish rows with duplicate or null ids."""
    metadata = struct(*quoted_columns(docs.drop("text"))).cast("string")
    return xxhash64("text", metadata)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised lookup table if its row count allows.

    Broadcasting avoids shuffling the document text. Larger tables fall back to a shuffle join.
    """
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def with_updated_text(
    docs: DataFrame, new_text: Column, condition: Column
) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, in the rows that match ``condition``."""
    updated = docs.withColumn("text", when(condition, new_text).otherwise(col("text")))
    if dtype := dict(docs.dtypes).get("n_chars"):
        length = when(condition, F.length("text").cast(dtype)).otherwise(col("n_chars"))
        return updated.withColumn("n_chars", length)
    return updated


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    *inputs: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns using ``compute``, which maps Arrow arrays to columns by name.

    Each call receives about ``slice_bytes`` of the first input, or more if one value is larger.
    Results are yielded immediately, which bounds worker memory for any session batch size.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (
            batch if isinstance(batch, tuple) else [batch] for batch in batches
        ):
            for row_slice in iter_slices(columns[0], slice_bytes):
                outputs = compute(*(column[row_slice] for column in columns))
                arrays = [pa.array(outputs[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()  # Idle workers would retain this memory

    # Filters on the new columns cannot be pushed below a generator, so the UDF runs only once.
    results = inline(array(arrow_udf(process_batches, output_schema)(*inputs)))
    return df.select(*quoted_columns(df.drop(*output_schema.names)), results)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` over strings or numeric lists."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values)
        byte_width = values.type.value_type.byte_width
    else:
        lengths, byte_width = pc.binary_length(values), 1
    sizes = byte_width * lengths.fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    with_added: bool = False,
) -> DataFrame:
    """Apply a transform that filters or edits documents, and return the original columns.

    Columns outside ``DOCUMENT_COLUMNS`` are temporarily renamed so the transform cannot overwrite
    them. With ``with_added``, new columns are appended, with trailing underscores as needed to
    avoid collisions with the original names.
    """
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"own_{uuid4().hex}"
        for name in docs.columns
    ]
    result = transform(docs.toDF(*aliases))
    reserved_names = {name.lower() for name in docs.columns}

    def resolve_collision(name: str) -> str:
        return resolve_collision(f"{name}_") if name.lower() in reserved_names else name

    added = result.drop(*aliases).columns if with_added else []
    return result.select(*aliases, *added).toDF(
        *docs.columns, *map(resolve_collision, added)
    )
