"""Exact top-k inner-product search using no-random-access (NRA) aggregation in each shard.

Candidates are shuffled once to deduplicate ids. Queries are sized, broadcast, and streamed through
each shard's :class:`~visitlens.llm.sorted_lists.SortedLists`. An initial pass over all shards
computes a lower bound (``floor``) on each query's k-th score (Cao and Wang, PODC 2004), so shards
without good candidates can terminate as early as those with them. Exact scores are computed only
for the candidates left after pruning, and the per-shard results are then merged.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    format_string,
    pmod,
    raise_error,
    row_number,
    size,
    when,
    xxhash64,
)

from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.sorted_lists import SortedLists
from visitlens.llm.vectors import as_matrix, is_finite, quantize
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

_INT64_INFO = np.iinfo(np.int64)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    """Yield a partition's rows as tables of about ``shard_rows`` rows, each sorted by id."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), shard_rows):
            buffer.append(batch.slice(start, shard_rows))
            if sum(map(len, buffer)) >= shard_rows:
                yield pa.Table.from_batches(buffer).sort_by("id")
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("id")


class _Shard:
    """A subset of the candidates, sorted by id, with its sorted-list index."""

    def __init__(self, candidates: pa.Table, width: int, k: int, exclude_self: bool):
        self._ids = candidates["id"].to_numpy()
        self._vectors = as_matrix(candidates["vector"], width)
        self._lists = SortedLists(self._vectors)
        self._k = k
        self._exclude_self = exclude_self

    def lower_bounds(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's highest score lower bounds, from the ends of the sorted lists."""
        ids, weights, excluded_idx = self._unpacked(queries)
        bounds = self._lists.scout(weights, excluded_idx, self._k)
        return pa.record_batch(
            {"id": np.repeat(ids, bounds.shape[1]), "floor": bounds.ravel()}
        )

    def winners(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Score unpruned candidates exactly. ``excess`` holds the sign of any int64 overflow."""
        ids, weights, excluded_idx = self._unpacked(queries)
        thresholds = queries["floor"].fill_null(-np.inf).to_numpy()
        _, *pairs = zip(
            *self._lists.finalists(weights, excluded_idx, self._k, thresholds)
        )
        query_idx, candidate_idx = map(np.concatenate, pairs)
        needs_python_int = self._lists.rounding(weights.astype(float)).any()
        to_int = np.frompyfunc(int, 1, 1) if needs_python_int else np.int64
        scores = (
            to_int(weights[query_idx]) * to_int(self._vectors[candidate_idx])
        ).sum(axis=1)
        clipped = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        columns = (
            ids[query_idx],
            self._ids[candidate_idx],
            clipped,
            np.sign(scores - clipped),
        )
        names = ["query_id", "vec_id", "score", "excess"]
        return pa.record_batch(
            [column.astype(np.int64) for column in columns], names=names
        )

    def _unpacked(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = queries["id"].to_numpy()
        is_excluded = np.isin(ids, self._ids) & self._exclude_self
        excluded_idx = np.where(is_excluded, np.searchsorted(self._ids, ids), -1)
        return ids, as_matrix(queries["vector"], self._vectors.shape[1]), excluded_idx


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = forall("vector", lambda x: x % 1 == 0)
    validated = when(is_integral, col("vector")).otherwise(
        raise_error("need whole components")
    )
    return materialize_to_parquet(
        vectors.select(col("vec_id").cast("long").alias("id"), "vector")
        .filter(col("id").isNotNull() & is_finite("vector"))
        .groupBy("id")
        .agg(F.min(validated).alias("vector"))
    )


def _broadcast_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    build_shards: Callable[[Iterator[pa.RecordBatch]], Iterator[_Shard]],
    block_rows: int,
) -> DataFrame:
    """Compute and materialize each query's top ``k``. The queries must fit in a broadcast."""

    def search_shards(
        query_df: DataFrame, search: Callable, schema: str, window: WindowSpec
    ) -> DataFrame:
        queries_bc = candidates.sparkSession.sparkContext.broadcast(query_df.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [
                block for block in queries_bc.value.to_batches(block_rows) if len(block)
            ]
            return (
                search(shard, block)
                for shard in build_shards(batches)
                for block in blocks
            )

        results = candidates.mapInArrow(search_partition, schema)
        ranked = results.withColumn("rank", row_number().over(window))
        top_k = materialize_to_parquet(ranked.filter(col("rank") <= k))
        queries_bc.destroy()
        return top_k

    by_bound = Window.partitionBy("id").orderBy(desc("floor"))
    bounds = search_shards(
        queries, _Shard.lower_bounds, "id long, floor double", by_bound
    )
    queries_with_bounds = queries.join(bounds.filter(col("rank") == k), "id", "left")
    by_score = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("excess"), "vec_id"
    )
    schema = "query_id long, vec_id long, score long, excess long"
    return search_shards(queries_with_bounds, _Shard.winners, schema, by_score)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``, stored as integers or doubles.
    Ties go to the smaller id. Each task processes about ``shard_rows`` candidates and
    ``block_rows`` queries at a time. Each ``broadcast_bytes`` of queries requires a separate pass
    over the materialized candidates.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Scores are exact at any magnitude, but a returned score that overflows
    a long raises an error. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with scratch_space(queries.sparkSession) as persist_result:
        queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
        lengths = (
            df.agg(F.max(size("vector"))).first()[0] for df in (queries, candidates)
        )
        width = max(length or 1 for length in lengths)
        make_shard = partial(_Shard, width=width, k=k, exclude_self=exclude_self)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
            return map(make_shard, _iter_shards(batches, shard_rows))

        n_passes = max(
            1, math.ceil(queries.count() * 8 * (width + 3) / broadcast_bytes)
        )
        buckets = (
            queries.filter(pmod(xxhash64("id"), n_passes) == n) for n in range(n_passes)
        )
        results = (
            _broadcast_top_k(df, candidates, k, build_shards, block_rows)
            for df in buckets
        )
        overflow = raise_error(
            format_string("a score of query %d exceeds a long", "query_id")
        )
        score = (
            when(col("excess") == 0, col("score")).otherwise(overflow).alias("score")
        )
        return persist_result(
            reduce(DataFrame.union, results).select("query_id", "rank", "vec_id", score)
        )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the top ``k`` other embeddings for each id divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return top_k_inner_products(queries, vectors, k, exclude_self=True)
