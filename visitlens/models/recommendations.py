"""Brand recommendations using item-based collaborative filtering.

Each brand a user has visited adds to another brand's score the share of its visitors who also visit
that brand, damped by that brand's popularity (Deshpande and Karypis, ACM TOIS 2004). The weights
are a sparse table with a row for each pair of brands that share a visitor. Matrix factorisation
would instead shuffle the factors of nearly every user to the task that holds a popular brand.
"""

import math
import sys
from collections.abc import Iterator
from datetime import date
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    log1p,
    pmod,
    reverse,
    row_number,
    sqrt,
    xxhash64,
)

from visitlens.operators.itemsets import count_pairs
from visitlens.reports.affinity import brands_per_user
from visitlens.sources.tables import read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

TRAINING_CUTOFF = date(2019, 10, 1)
NUM_RECOMMENDATIONS = 10
WEIGHTS_PER_PASS = 1_000_000

_VOTES_AT_ONCE = 100_000
_PRIOR_VISITORS = (
    10  # smoothing prior that limits the influence of brands with few visitors
)
_POPULARITY_WEIGHT = 1e-12  # only breaks ties between brands with no similarity score

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def brand_weights(histories: DataFrame) -> DataFrame:
    """Compute ``(source, brand, weight)`` from one row per user with visited brands in ``items``.

    Every brand also has a row with a null source, whose tiny popularity weight applies to all users.
    """
    visitor_counts = (
        histories.select(explode("items").alias("brand")).groupBy("brand").count()
    )
    directed_pairs = explode(array("items", reverse("items")))
    share = col("baskets") / (col("source_count") + _PRIOR_VISITORS)
    similarities = (
        count_pairs(histories)
        .withColumn("items", directed_pairs)
        .select(
            col("items")[0].alias("source"), col("items")[1].alias("brand"), "baskets"
        )
        .join(visitor_counts.toDF("source", "source_count"), "source")
        .join(visitor_counts, "brand")
        .withColumn("weight", share / sqrt(col("count") + _PRIOR_VISITORS))
    )
    popularity = visitor_counts.withColumn(
        "weight", _POPULARITY_WEIGHT * log1p("count")
    )
    weights = similarities.unionByName(popularity, allowMissingColumns=True)
    return weights.select("source", "brand", "weight")


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _row_item_indices(items: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Return the sorted, distinct (row index, ``vocabulary`` index) pairs as a 2 x N array."""
    item_indices = pc.index_in(items.flatten(), vocabulary).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(items)), items.value_lengths().fill_null(0))
    return np.stack(
        np.divmod(np.unique((rows << 32 | item_indices)[item_indices >= 0]), 1 << 32)
    )


class _WeightBlock:
    """A sparse matrix of all weights for one block of target brands, indexed in name order."""

    def __init__(self, block: pa.Table, choices: int):
        popularity = block.filter(block["source"].is_null()).sort_by("brand")
        self._brands = popularity["brand"].combine_chunks()
        self._choices = choices
        self._base_scores = popularity["weight"].to_numpy()
        self._by_popularity = np.argsort(-self._base_scores, kind="stable")

        similarities = block.drop_null().sort_by("source")
        self._sources = pc.unique(similarities["source"])
        source_indices = pc.index_in(similarities["source"], self._sources)
        self._starts = np.searchsorted(
            source_indices, np.arange(len(self._sources) + 1)
        )
        self._targets = pc.index_in(similarities["brand"], self._brands).to_numpy()
        self._weights = similarities["weight"].to_numpy()

    def best_unvisited(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each user's top unvisited brands, in chunks balanced by number of weights to sum."""
        for users in batches:
            sources, visited = (
                _row_item_indices(users["items"], vocab)
                for vocab in (self._sources, self._brands)
            )
            weight_counts = np.bincount(
                sources[0], np.diff(self._starts)[sources[1]], len(users)
            )
            splits = (
                np.flatnonzero(
                    np.diff(np.cumsum(weight_counts + self._choices) // _VOTES_AT_ONCE)
                )
                + 1
            )
            for bounds in pairwise([0, *splits, len(users)]):
                chunk_pairs = (
                    pairs[:, slice(*np.searchsorted(pairs[0], bounds))]
                    for pairs in (sources, visited)
                )
                rows, brands, scores = self._winners(
                    self._votes(np.arange(*bounds), *chunk_pairs)
                )
                columns = [
                    users["user_id"].take(rows),
                    self._brands.take(brands),
                    scores,
                ]
                yield pa.record_batch(columns, names=["user_id", "brand", "score"])

    def _votes(
        self, rows: np.ndarray, sources: np.ndarray, visited: np.ndarray
    ) -> pa.Table:
        """Return the score contributions for each ``cell``, a packed (user row, brand) key.

        Visited brands are masked with ``-inf``. Just enough popular brands are added as zero-weight
        fallbacks to fill each user's recommendations.
        """
        weight_counts = np.diff(self._starts)[sources[1]]
        weight_indices = _concat_ranges(self._starts[sources[1]], weight_counts)
        num_visited = np.diff(
            np.searchsorted(visited[0], rows), append=visited.shape[1]
        )
        num_fallbacks = np.minimum(self._choices + num_visited, len(self._brands))
        cells = [
            np.repeat(sources[0], weight_counts) << 32 | self._targets[weight_indices],
            np.repeat(rows, num_fallbacks) << 32
            | self._by_popularity[_concat_ranges(0, num_fallbacks)],
            visited[0] << 32 | visited[1],
        ]
        weights = [
            self._weights[weight_indices],
            np.zeros(num_fallbacks.sum()),
            np.full(num_visited.sum(), -np.inf),
        ]
        return pa.table(
            {"cell": np.concatenate(cells), "weight": np.concatenate(weights)}
        )

    def _winners(
        self, contributions: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, brand index and score of each user's top brands, breaking ties by name."""
        sums = contributions.group_by("cell", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        sums = sums.filter(pc.is_finite(sums["weight_sum"]))
        rows, brands = np.divmod(sums["cell"].to_numpy(), 1 << 32)
        scores = sums["weight_sum"].to_numpy() + self._base_scores[brands]
        order = np.lexsort((brands, -scores, rows))
        top_indices = order[_concat_ranges(0, np.bincount(rows)) < self._choices]
        return rows[top_indices], brands[top_indices], scores[top_indices]


def recommend(
    histories: DataFrame,
    weights: DataFrame,
    choices: int = NUM_RECOMMENDATIONS,
    weights_per_pass: int = WEIGHTS_PER_PASS,
) -> DataFrame:
    """Return the top ``choices`` unvisited brands for each user.

    The weights are counted and sent to the tasks in blocks of about ``weights_per_pass`` rows. Each
    block scores a subset of brands for all users, and the top results of all blocks are merged. The
    cost scales with the number of weights applied, not the size of the catalogue.
    """
    weights = checkpoint_to_shared_dir(weights)
    num_blocks = max(1, math.ceil(weights.count() / weights_per_pass))
    block_id = pmod(xxhash64("brand"), lit(num_blocks))
    blocks = (weights.filter(block_id == i).toArrow() for i in range(num_blocks))
    users = histories.select("user_id", "items")
    schema = "user_id long, brand string, score double"
    scorers = (_WeightBlock(block, choices).best_unvisited for block in blocks)
    candidates = (
        checkpoint_to_shared_dir(users.mapInArrow(scorer, schema)) for scorer in scorers
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "brand")
    )
    return (
        reduce(DataFrame.union, candidates)
        .select("user_id", rank.alias("choice_rank"), "brand", "score")
        .filter(col("choice_rank") <= choices)
    )


def brand_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = TRAINING_CUTOFF,
    choices: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the new brands each user is most likely to try, for building brand audiences."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    training_visits = visits.filter(col("visit_date") < learn_before)
    histories = checkpoint_to_shared_dir(brands_per_user(training_visits, brands))
    return recommend(histories, brand_weights(histories), choices)
