"""Compress vectors to one byte per subvector with product quantization (Jégou et al., 2011).

Each subvector is replaced by the index of the nearest centroid in its codebook. The search
partitions the space into a grid. A centroid is *dominated* in a cell if its minimum distance to the
cell's bounding box exceeds another centroid's maximum distance. The remaining centroids are cached
per cell, and exact distances are computed only for those. All arithmetic uses integers, so results
are independent of both the grid and the row partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    size,
)

from visitlens.llm.arrays import flatten_bytes, lengths_to_offsets, pack
from visitlens.llm.corpus import with_arrow_columns, read_corpus_table, iter_slices
from visitlens.llm.vectors import as_matrix, is_finite, quantize
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

MAX_ENTRIES = 256
REMEMBERED_CELLS = 1 << 16

_POINT_BATCH_SIZE = 512
_DIGIT_BITS = 32


def _reach(n_dims: int) -> int:
    """Return a component magnitude limit that keeps squared distances over ``n_dims`` in int64."""
    return math.isqrt(2**58 // n_dims)


def _to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Cast a ``(parts, rows, width)`` array to int64, or Python ints if distances may overflow."""
    parts, _, width = values.shape
    limit = _reach(parts * width)
    if np.any((values > limit) | (values < -limit)):
        return np.frompyfunc(int, 1, 1)(values)
    return values.astype(np.int64)


def _to_subvector_array(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Split vectors into a subvector array of shape ``(parts, rows, width)``."""
    if (pc.max(pc.list_value_length(vectors)).as_py() or 0) > parts * width:
        raise ValueError(f"the codebooks cover only {parts * width} components")
    matrix = as_matrix(vectors, parts * width)
    if np.any(matrix % 1 != 0):
        raise ValueError("exact distances need whole components")
    return _to_exact_integers(matrix.reshape(len(vectors), parts, width).swapaxes(0, 1))


def _split_into_digits(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split big integers into ``digit << shift`` terms by flat index ``slot``, to sum as longs."""
    signs = np.sign(sums).ravel()
    remaining = np.abs(sums).ravel()
    shift = 0
    while len(slots := np.flatnonzero(remaining)):
        digits = (signs[slots] * (remaining[slots] % 2**_DIGIT_BITS)).astype(np.int64)
        yield pa.record_batch(
            {"slot": slots, "shift": np.full_like(slots, shift), "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS


def _nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same row and column indices as ``np.nonzero``, using a faster flat search."""
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])


def _row_bytes(matrix: np.ndarray) -> list[bytes]:
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
        .tolist()
    )


class CellCache:
    """Nearest-centroid search for one codebook, caching each grid cell's undominated centroids.

    The grid covers the range in which distances fit in int64. A centroid outside it is clipped to
    the edge to get a lower bound on its distance, and never dominates another. A point outside it
    is compared with every centroid.
    """

    def __init__(self, entries: np.ndarray, cell_width: int | None = None):
        self._entries = entries
        self._places, self._is_on_grid = self._on_grid(entries)
        self._cell_width = cell_width or self._fitting_width(self._places)
        self._undominated: dict[bytes, bytes] = {}

    @staticmethod
    def _on_grid(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points clipped to the grid, and a mask of those already within its bounds."""
        limit = _reach(points.shape[1])
        clipped = points.clip(-limit, limit).astype(np.int64)
        return clipped, (clipped == points).all(axis=1)

    @staticmethod
    def _fitting_width(entries: np.ndarray) -> int:
        """Return the width that makes a cell's diagonal a third of the median centroid spacing."""
        sq_distances = [np.square(entries - entry).sum(axis=1) for entry in entries]
        nearest = [row[row > 0].min() for row in sq_distances if row.any()] or [0]
        return max(1, round(math.sqrt(np.median(nearest) / entries.shape[1]) / 3))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        assignments = np.empty(len(points), np.int64)
        errors = np.empty(len(points), np.result_type(points, self._entries))
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            span = slice(start, start + _POINT_BATCH_SIZE)
            rows, entries = _nonzero_indices(self.candidates(points[span]))
            diffs = points[span].take(rows, axis=0) - self._entries.take(
                entries, axis=0
            )
            distances = np.vecdot(diffs, diffs)
            offsets = lengths_to_offsets(np.bincount(rows))[:-1]
            errors[span] = np.minimum.reduceat(distances, offsets)
            min_indices = np.flatnonzero(distances == errors[span][rows])
            assignments[span] = entries[
                min_indices[np.searchsorted(min_indices, offsets)]
            ]
        return assignments, errors

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a ``(points, entries)`` mask of the undominated centroids in each point's cell."""
        if len(self._undominated) > REMEMBERED_CELLS:
            self._undominated.clear()
        clipped, is_on_grid = self._on_grid(points)
        cells = clipped // self._cell_width
        keys = _row_bytes(cells.astype(np.int32))
        if misses := {
            key: row for row, key in enumerate(keys) if key not in self._undominated
        }:
            bitmasks = np.packbits(
                self._undominated_in(cells[list(misses.values())]), axis=1
            )
            self._undominated.update(zip(misses, _row_bytes(bitmasks)))
        packed = np.frombuffer(
            b"".join(self._undominated[key] for key in keys), np.uint8
        )
        bits = np.unpackbits(
            packed.reshape(len(points), -1), axis=1, count=len(self._entries)
        )
        bits[~is_on_grid] = 1
        return bits.view(bool)

    def _undominated_in(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, flag centroids whose minimum distance is at most every centroid's maximum.

        Along each axis the cells fall into only a few *slabs*, whose distances are computed once.
        Maximum distances are needed only for centroids that the closest one does not dominate.
        """
        n_dims = cells.shape[1]
        slab_keys, slabs = np.unique(
            cells * n_dims + np.arange(n_dims), return_inverse=True
        )
        positions, axis = np.divmod(slab_keys, n_dims)
        to_low = self._cell_width * positions[:, None] - self._places.T[axis]
        from_high = 1 - self._cell_width - to_low
        slab_min = np.maximum(to_low, from_high).clip(0) ** 2
        slab_max = np.minimum(to_low, from_high) ** 2
        dtype = np.min_scalar_type(n_dims * int(slab_max.max()))
        slabs, slab_min = slabs.reshape(cells.shape).T, slab_min.astype(dtype)

        min_distances, buffer = np.zeros((2, len(cells), len(self._entries)), dtype)
        for axis_slabs in slabs:
            min_distances += slab_min.take(axis_slabs, axis=0, out=buffer, mode="clip")

        def compute_max_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
            sums = (
                slab_max.take(slabs[:, rows] * len(self._entries) + entries)
                .sum(axis=0)
                .astype(dtype)
            )
            sums[~self._is_on_grid[entries]] = np.iinfo(dtype).max
            return sums

        upper_bound = compute_max_distances(
            np.arange(len(cells)), min_distances.argmin(axis=1)
        )
        rows, entries = _nonzero_indices(min_distances < upper_bound[:, None])
        np.minimum.at(upper_bound, rows, compute_max_distances(rows, entries))
        return min_distances <= upper_bound[:, None]


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids of shape ``(parts, entries, width)``. ``cell_width`` only affects speed."""

    entries: np.ndarray
    cell_width: int | None = None

    @property
    def sha256(self) -> str:
        """The SHA-256 digest of all components, formatted as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each ``vector``'s ``code`` (one byte per subvector) and its squared ``error``.

        Rows with a null vector, or a null or non-finite component, are dropped. Shorter vectors are
        zero-padded, and duplicate rows are each encoded. Existing columns with the same names are
        replaced, and empty input returns no rows. Components may have any magnitude, but encoding
        fails if an ``error`` overflows a long.
        """
        (parts, _, width), caches = self.entries.shape, self._caches()

        def encode_batch(batch: pa.Array) -> dict:
            nearest = map(
                CellCache.nearest, caches, _to_subvector_array(batch, parts, width)
            )
            assignments, errors = map(np.column_stack, zip(*nearest))
            code = pack(
                assignments.astype(np.uint8).ravel(), parts * np.arange(len(batch) + 1)
            )
            if (error := errors.sum(axis=1)).max(initial=0) > np.iinfo(np.int64).max:
                raise OverflowError("a vector's squared error exceeds a long")
            return {"code": code, "error": error}

        valid_df = vectors.filter(is_finite("vector"))
        return with_arrow_columns(
            valid_df, encode_batch, "code binary, error long", "vector"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the vector reconstructed from each ``code`` (null for a null code)."""
        entries, (parts, _, width) = self.entries.astype(np.int64), self.entries.shape

        def decode_batch(codes: pa.Array) -> dict:
            assignments, offsets = flatten_bytes(codes)
            values = entries[np.arange(parts), assignments.reshape(-1, parts)].ravel()
            decoded = pa.ListArray.from_arrays(
                width * offsets, values, mask=codes.is_null()
            )
            return {"decoded": decoded}

        return with_arrow_columns(encoded, decode_batch, "decoded array<long>", "code")

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Run one iteration of Lloyd's algorithm and return the updated codebooks.

        Each centroid moves to the floored mean of its assigned subvectors, or is unchanged if it
        has none. Each task emits one table of partial sums, and only the totals are collected.
        """
        (parts, n_entries, width), caches = self.entries.shape, self._caches()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, n_entries, width + 1), object)
            for chunk in (
                batch[0][span] for batch in batches for span in iter_slices(batch[0])
            ):
                for part_sums, cache, points in zip(
                    sums, caches, _to_subvector_array(chunk, parts, width)
                ):
                    delta = np.zeros(part_sums.shape, points.dtype)
                    np.add.at(
                        delta,
                        cache.nearest(points)[0],
                        np.insert(points, width, 1, axis=1),
                    )
                    part_sums += delta
            yield from _split_into_digits(sums)

        totals = (
            vectors.select("vector")
            .mapInArrow(sum_partition, "slot long, shift long, digit long")
            .groupBy("slot", "shift")
            .sum("digit")
            .toArrow()
        )
        slots, shifts, digits = (column.to_numpy() for column in totals.columns)
        sums = np.zeros(parts * n_entries * (width + 1), object)
        np.add.at(sums, slots, digits.astype(object) << shifts.astype(object))
        sums, counts = np.split(
            sums.reshape(parts, n_entries, width + 1), [width], axis=2
        )
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        return Codebooks(_to_exact_integers(means), self.cell_width)

    def _caches(self) -> list[CellCache]:
        return [CellCache(entries, self.cell_width) for entries in self.entries]


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    iterations: int = 4,
    cell_width: int | None = None,
) -> Codebooks:
    """Fit codebooks to all integer-valued ``(vec_id, vector)`` rows using Lloyd's algorithm.

    Centroids are initialized from the ``entries`` rows with the smallest ids, or from all rows if
    there are fewer. Null ids sort last, and ties on id are broken by vector. Training uses every
    row, including duplicates, except those that :meth:`Codebooks.encode` drops. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``parts``. Other columns are
    ignored, and empty input gives empty codebooks. Distances and sums are exact at any magnitude.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"need at least one part, and 1 to {MAX_ENTRIES} entries")
    with scratch_space(vectors.sparkSession):
        valid_df = materialize_to_parquet(
            vectors.filter(is_finite("vector")).select("vec_id", "vector")
        )
        [max_length] = valid_df.agg(F.max(size("vector"))).first()
        seed_rows = (
            valid_df.orderBy(asc_nulls_last("vec_id"), "vector")
            .limit(entries)
            .toArrow()
        )
        seeds = _to_subvector_array(
            seed_rows["vector"], parts, math.ceil((max_length or 1) / parts)
        )
        codebooks = Codebooks(seeds, cell_width)
        for _ in range(iterations):
            codebooks = codebooks.refined(valid_df)
    return codebooks


def embedding_codes(
    spark: SparkSession, data_dir: str, *, scale: int = 1024
) -> DataFrame:
    """Return each embedding's code and error, its label's total error, and the codebooks' digest.

    Rows with a null label form a single group.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    group_key = coalesce(concat(lit(":"), col("label").cast("string")), lit(""))
    vectors = embeddings.select(
        "vec_id", group_key.alias("group"), quantize("embedding", scale).alias("vector")
    )
    codebooks = train_codebooks(vectors)
    encoded = materialize_to_parquet(codebooks.encode(vectors).drop("vector"))
    totals = encoded.groupBy("group").agg(
        count("*").alias("rows"), F.sum("error").alias("total")
    )
    return salted_join_by_count(
        encoded, materialize_to_parquet(totals), "group", "rows"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        col("total").alias("label_error"),
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )
