"""Helpers for representing embeddings as integer-valued vectors for exact arithmetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(column: str) -> Column:
    """Return whether the vector is non-null and all its components are non-null and finite."""
    return coalesce(
        forall(column, lambda x: F.abs(x.cast("double")) < np.inf), lit(False)
    )


def quantize(column: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, stored as a double to avoid overflow."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(column, quantize_component)


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
