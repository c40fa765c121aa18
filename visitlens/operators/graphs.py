"""Connected components and PageRank, implemented as iterative joins with reliable checkpoints."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from visitlens.operators.joins import join_lookup
from visitlens.sources.workspace import checkpoint_to_shared_dir, materialize_to_parquet

_STEPS_PER_CHECKPOINT = 6
_MIN_TOLERANCE = 1e-8  # below this, floating-point error could prevent convergence


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Find the connected components of undirected edges ``(source, target)`` between integer nodes.

    Returns ``(node, component, size)`` for each node that is connected to another node, where
    ``component`` is the smallest node ID in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    nearby node with the smallest hash. The graph shrinks by a constant factor per iteration, so
    even a long chain takes a logarithmic number of iterations, and a fully contracted component
    costs nothing in later ones. Each task holds at most about ``edges_per_task`` edges.
    """
    edges = _deduplicate_edges(input_edges)
    mappings = []
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        mappings.append(
            _choose_representatives(
                edges.repartition(num_partitions), seed=len(mappings)
            )
        )
        if num_partitions == 1:
            break
        edges = _merge_nodes(edges, mappings[-1])

    representatives = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(
            representatives.toDF("leader", "final"), "leader", "left"
        )
        representatives = checkpoint_to_shared_dir(
            resolved.select("node", coalesce("final", "leader").alias("leader"))
        )
    components = representatives.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(representatives, components, "leader").drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, orienting each so that ``source < target``."""
    lower, upper = (func("source", "target").cast("long") for func in (least, greatest))
    non_loop_edges = edges.filter(col("source") != col("target"))
    return materialize_to_parquet(
        non_loop_edges.select(lower.alias("source"), upper.alias("target")).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-hash node reachable within any one partition.

    The candidates include at least its neighbours, and its whole component once all edges fit in
    one partition.
    """

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition_edges = pa.Table.from_batches(batches)

        # Index the nodes in hash order.
        nodes = np.concatenate([partition_edges["source"], partition_edges["target"]])
        hashes = np.concatenate(
            [partition_edges["source_hash"], partition_edges["target_hash"]]
        )
        nodes, first_indices, endpoints = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        # Union-find: link each edge's larger root to its smaller one and compress paths until they match.
        parent = np.arange(len(nodes))
        while np.any((roots := parent[endpoints])[0] != roots[1]):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while np.any(parent != parent[parent]):
                parent = parent[parent]
        yield pa.record_batch(
            {"node": nodes[hash_order], "leader": nodes[hash_order][parent]}
        )

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    return materialize_to_parquet(
        edges.withColumns(
            {"source_hash": hash_node("source"), "target_hash": hash_node("target")}
        )
        .mapInArrow(find_partition_roots, "node long, leader long")
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def _merge_nodes(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, col("leader")).drop("leader")
    return _deduplicate_edges(edges)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute PageRank ``(node, score)`` for a graph with edges ``(source, target, weight)``.

    Weights must be positive. The scores sum to 1, and each has a relative error of at most
    ``tolerance``. ``edges`` is read several times, so checkpoint it if it is expensive to compute.
    """
    if not (0 <= damping < 1 and tolerance >= _MIN_TOLERANCE):
        raise ValueError(f"need 0 <= damping < 1 and tolerance >= {_MIN_TOLERANCE}")
    transitions = materialize_to_parquet(_transition_probabilities(edges))
    scores = (
        transitions.select(col("target").alias("node"))
        .distinct()
        .withColumn("score", lit(1.0))
    )

    # Scores are scaled to average 1. If no score changes by more than e * (1 - damping) in an
    # iteration, each has a relative error of at most e, and normalising can at most double that.
    not_converged = F.abs(col("score") - col("previous")) > tolerance / 3 * (
        1 - damping
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _page_rank_step(transitions, scores, damping)
        scores = checkpoint_to_shared_dir(scores)
        if scores.filter(not_converged).isEmpty():
            break
    real_nodes = scores.filter(col("node").isNotNull())
    return real_nodes.select(
        "node", (col("score") / real_nodes.agg(F.sum("score")).scalar()).alias("score")
    )


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return the random walk's transition probabilities as ``(source, target, chance)``.

    Dangling nodes link to a virtual null node, which links uniformly to all nodes. This preserves
    the ratios between real scores and avoids a global sum per iteration. Every node also has a
    zero-probability self-loop, which keeps it and its previous score in each iteration's output.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = join_lookup(edges, out_weights, "source").select(
        "source", "target", (col("weight") / col("outflow")).alias("chance")
    )
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    virtual_node = lit(None).cast(edges.schema["source"].dataType)
    node_count = nodes.agg(count("*")).scalar()
    dangling_nodes = nodes.join(out_weights, "source", "left_anti")
    return (
        edge_transitions.union(dangling_nodes.select("source", virtual_node, lit(1.0)))
        .union(nodes.select(virtual_node, "source", try_divide(lit(1.0), node_count)))
        .union(nodes.select("source", "source", lit(0.0)))
        .union(edges.sparkSession.range(1).select(virtual_node, virtual_node, lit(0.0)))
    )


def _page_rank_step(
    transitions: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    incoming_score = F.sum(col("score") * col("chance"))
    previous_score = F.max(when(col("source").eqNullSafe(col("target")), col("score")))
    return (
        transitions.join(scores, col("source").eqNullSafe(col("node")))
        .groupBy(col("target").alias("node"))
        .agg(
            (1 - damping + damping * incoming_score).alias("score"),
            previous_score.alias("previous"),
        )
    )
