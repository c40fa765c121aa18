"""Near-duplicate document grouping, using an inverted index on MinHash signature coordinates.

Identical shingle sets collapse into one *node*, indexed by each (coordinate, value) pair of its
signature. Nodes that collide on enough coordinates must share one of their shortest posting lists,
their *prefix*, so only those lists generate candidates. Candidates are compared in *comparison
groups*: tasks of bounded size that count collisions and verify edges on the full sets. No posting
list is expanded into all its pairs.

1. Compare every node with its *hubs*, the most central nodes on its prefix lists. This connects
   nearly all of a duplicate group, in work proportional to its size.
2. Some lists still contain unconnected nodes. Two similar sets must also share one of their rarest
   shingles, and this exact bound prunes most of these nodes or splits them into small buckets.
3. Compare the remaining nodes block by block, using compact set summaries (``outline``). Full sets
   are joined only for nodes whose summaries match. This finds every remaining edge that would
   change a group.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from visitlens.llm.arrays import mix64, offsets_to_row_indices, pack, unpack
from visitlens.llm.corpus import (
    with_arrow_columns,
    broadcast_if_small,
    read_corpus_table,
    row_hash,
    iter_slices,
)
from visitlens.llm.minhash import ComparisonGroup, ShingleSets, SimilarityConfig
from visitlens.operators.graphs import connected_components
from visitlens.operators.joins import join_lookup, salted_join_by_count, semi_join
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

# A comparison group holds one or two blocks of about BLOCK_NODES nodes. When all block pairs are
# compared, blocks grow up to MAX_BLOCK_NODES to limit the smaller bucket to GRID_SIDE blocks.
# No block exceeds BLOCK_SHINGLES shingles.
BLOCK_NODES = 64
GRID_SIDE = 8
MAX_BLOCK_NODES = 4096
BLOCK_SHINGLES = 1_000_000

_LISTS_PER_HUB = 4


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and MinHash signature of each row's shingle set."""

    def sketch_batch(batch: pa.Array) -> dict:
        sets = ShingleSets.of(batch, config.shingle_words)
        signatures = list(sets.signatures(config.coordinates))
        return {
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "signature": signatures,
        }

    schema = "n_shingles long, digest binary, signature array<long>"
    return with_arrow_columns(texts, sketch_batch, schema, "text").drop("text")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set and record its ``first`` row."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _prefix_postings(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return each node's postings on shared lists, excluding its ``min_matches - 1`` longest lists.

    All nodes use the same ordering, so the shortest list shared by a matching pair remains in both
    prefixes. This prunes lists inflated by boilerplate, and nodes with too few shared lists.
    """
    postings = nodes.select("node", explode("signature").alias("token"))
    shared_tokens = materialize_to_parquet(
        postings.groupBy("token").count().filter(col("count") > 1)
    )
    prefix = F.slice(
        "lists.token", 1, greatest(size("lists") - min_matches + 1, lit(0))
    )
    return (
        salted_join_by_count(postings, shared_tokens, "token", "count")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "token"))).alias("lists"),
            F.sum("count").alias("centrality"),
        )
        .select("node", "centrality", explode(prefix).alias("token"))
    )


def _find_candidates(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the nodes that share a prefix list, with the ``tokens`` and ``pivots`` of those lists.

    A list's pivot is its most central node. A node's ``centre`` is the most central of its pivots.
    """
    token_stats = (
        prefixes.groupBy("token")
        .agg(
            count("*").alias("members"),
            F.max(struct("centrality", "node")).alias("pivot"),
        )
        .filter(col("members") > 1)
    )
    return (
        join_lookup(prefixes, token_stats, "token", "inner")
        .groupBy("node")
        .agg(
            collect_list("token").alias("tokens"),
            collect_list("pivot.node").alias("pivots"),
            F.max("pivot").alias("centre"),
        )
        .join(nodes.select("node", "first.row_hash", "digest", "n_shingles"), "node")
    )


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Re-read the candidates' texts to compute their shingle sets and set summaries."""

    def shingle_batch(batch: pa.Array) -> dict:
        sets = ShingleSets.of(batch, config.shingle_words)
        return {
            "size": sets.sizes,
            "outline": sets.outlines(config.coordinates),
            "shingles": pack(sets.values, sets.offsets),
            "found": sets.digests(),
        }

    candidate_keys = broadcast_if_small(candidates.select("row_hash", "node", "digest"))
    schema = "size long, outline binary, shingles binary, found binary"
    return (
        with_arrow_columns(
            texts.join(candidate_keys, "row_hash"), shingle_batch, schema, "text"
        )
        .filter(col("found") == col("digest"))
        .select("node", "size", "outline", "shingles")
        .dropDuplicates(["node"])
    )


def _block_count(condition: Column, block_nodes: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the matching nodes."""
    load = greatest(lit(1 / block_nodes), col("n_shingles") / BLOCK_SHINGLES)
    return ceil(F.sum(when(condition, load.cast("decimal(18,9)")))).cast("int")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks).cast("int")


def _assign_hub_groups(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one comparison group (``meeting``) per hub, keyed by hub and block.

    A node's centre may belong to a larger nearby duplicate group, so a pivot of several of its
    lists also counts as a hub.
    """

    def is_frequent(pivot: Column) -> Column:
        return size("pivots") - size(array_remove("pivots", pivot)) >= _LISTS_PER_HUB

    hubs = array_union(
        array("centre.node"), F.filter(array_distinct("pivots"), is_frequent)
    )
    node_hubs = candidates.select("node", "n_shingles", explode(hubs).alias("hub"))
    block_counts = node_hubs.groupBy("hub").agg(
        _block_count(lit(True), BLOCK_NODES).alias("blocks")
    )
    group_key = struct("hub", _block_id(col("blocks")).alias("block")).alias("meeting")
    return join_lookup(node_hubs, block_counts, "hub").select("node", group_key)


def _hub_group_members(hub_groups: DataFrame) -> DataFrame:
    """Return the group members for the first pass, adding each hub to all of its groups."""
    node_and_hub = explode(array("node", "meeting.hub")).alias("node")
    members = hub_groups.select("meeting", node_and_hub).distinct()
    return members.withColumns({"label": col("node"), "side": lit(False)})


def _find_unresolved_nodes(
    candidates: DataFrame, hub_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes on posting lists that the first pass did not resolve.

    A list is resolved if its members are all connected, or were all compared in the same group at
    their centre. ``label`` is the node's component, and ``is_large`` marks components big enough
    to fill one side of the block grid.
    """
    labelled_nodes = materialize_to_parquet(
        candidates.join(hub_groups, "node")
        .filter(col("meeting.hub") == col("centre.node"))
        .join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .withColumn("is_large", zeroifnull("size") >= GRID_SIDE * BLOCK_NODES)
    )
    postings = labelled_nodes.select(
        "node", "label", "meeting", explode("tokens").alias("token")
    )
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("meeting") != F.max("meeting")
    )
    unresolved_tokens = (
        postings.groupBy("token").agg(is_unresolved.alias("mixed")).filter("mixed")
    )
    unresolved = semi_join(
        labelled_nodes,
        join_lookup(postings, unresolved_tokens, "token", "left_semi"),
        "node",
    )
    return unresolved.select("node", "n_shingles", "label", "is_large", "centre")


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["shingles"])
    ):
        shingles, offsets = unpack(chunk["shingles"], np.int64)
        repeated_nodes = chunk.select(["node", "label"]).take(
            offsets_to_row_indices(offsets)
        )
        yield repeated_nodes.append_column("shingle", pa.array(shingles))


def _rare_shingle_postings(
    unresolved: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Index each node by the shingles that could be the rarest one it shares with a match.

    Shingles confined to one component are dropped, and the rest are sorted by frequency. A pair's
    overlap is bounded by what remains of either set (``left``) from their first common shingle on.
    Pages that share only a template therefore produce no postings, however many there are.
    """
    node_shingles = sets.select("node", "shingles").join(
        unresolved.select("node", "label"), "node"
    )
    node_shingles = node_shingles.mapInArrow(
        _explode_shingles, "node long, label long, shingle long"
    )
    shared_shingles = materialize_to_parquet(
        node_shingles.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    min_overlap = ceil(min_percent * col("n_shingles") / 100)
    prefix_length = greatest(size("order") - min_overlap + 1, lit(0)).cast("int")
    return (
        salted_join_by_count(node_shingles, shared_shingles, "shingle", "holders")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("order"))
        .join(unresolved, "node")
        .withColumn("common", size("order"))
        .select(
            *unresolved.columns,
            "common",
            posexplode(F.slice("order.shingle", 1, prefix_length)),
        )
        .withColumns({"token": col("col"), "left": col("common") - col("pos")})
        .select(*unresolved.columns, "token", "left")
    )


def _assign_buckets(postings: DataFrame, min_percent: int) -> DataFrame:
    """Keep the postings that can still produce an edge and assign each to a bucket (``party``).

    A posting list that fits in one block is a bucket, keyed by its smallest node id. On a longer
    list, each large component gets its own bucket with a negative id and needs no internal
    comparisons. The other nodes are keyed by the list's highest-ranked centre, so that unmatched
    nodes based on the same template share a bucket.
    """
    token_stats = postings.groupBy("token").agg(
        (count("*") <= BLOCK_NODES).alias("is_short"),
        (F.min("label") != F.max("label")).alias("mixed"),
        F.min("n_shingles").alias("least_size"),
        F.min("node").alias("first"),
        F.max("centre")["node"].alias("host"),
    )
    min_total_size = col("n_shingles") + col("least_size")
    bucket = (
        when(col("is_short"), col("first"))
        .when(col("is_large"), -1 - col("label"))
        .otherwise(col("host"))
    )
    return (
        join_lookup(postings, token_stats.filter("mixed"), "token", "inner")
        .filter((100 + min_percent) * col("left") >= min_percent * min_total_size)
        .select("token", bucket.alias("party"), "node", "label", "n_shingles")
    )


def _build_bucket_pairs(postings: DataFrame) -> DataFrame:
    """For each bucket pair (``parties``), return the nodes that share a list with the other side."""
    bucket = col("party")
    other_bucket = col("other")
    token_buckets = postings.select("token", bucket.alias("other")).distinct()
    pair_key = struct(
        least(bucket, other_bucket).alias("low"),
        greatest(bucket, other_bucket).alias("high"),
    )
    return (
        join_lookup(postings, token_buckets, "token", "inner")
        .filter((bucket != other_bucket) | (bucket >= 0))
        .select(pair_key.alias("parties"), "party", "node", "label", "n_shingles")
        .distinct()
    )


def _block_pair_members(bucket_pairs: DataFrame) -> DataFrame:
    """Return the group members for the final pass: one group per block pair of each bucket pair."""

    def count_blocks(in_bucket: Column, in_other_bucket: Column) -> Column:
        own_count, other_count = (
            _block_count(condition, BLOCK_NODES)
            for condition in (in_bucket, in_other_bucket)
        )
        capped_count = least(
            own_count,
            greatest(lit(GRID_SIDE), ceil(GRID_SIDE * (own_count / other_count))),
        )
        return greatest(capped_count, _block_count(in_bucket, MAX_BLOCK_NODES)).cast(
            "int"
        )

    is_low, is_high = (
        col("party") == col(field) for field in ("parties.low", "parties.high")
    )
    block_counts = bucket_pairs.groupBy("parties").agg(
        count_blocks(is_low, is_high).alias("low_blocks"),
        count_blocks(is_high, is_low).alias("high_blocks"),
    )
    low_blocks = col("low_blocks")
    high_blocks = col("high_blocks")
    other_block = col("facing")
    own_block = _block_id(when(is_low, low_blocks).otherwise(high_blocks))
    other_block_ids = sequence(
        lit(0), when(is_low, high_blocks).otherwise(low_blocks) - 1
    )
    side = when(is_low & is_high, own_block > other_block).otherwise(is_high)
    block_pair = when(side, array(other_block, own_block)).otherwise(
        array(own_block, other_block)
    )
    return (
        join_lookup(bucket_pairs, block_counts, "parties")
        .withColumn("facing", explode(other_block_ids))
        .select(
            struct("parties", block_pair).alias("meeting"),
            "node",
            "label",
            side.alias("side"),
        )
    )


def _build_comparison_group(
    table: pa.Table, config: SimilarityConfig
) -> tuple[pa.Table, ComparisonGroup]:
    table = table.sort_by("size")
    columns = (table[name].to_numpy() for name in ("size", "label", "side"))
    return table, ComparisonGroup(table["outline"].combine_chunks(), *columns, config)


def _prefilter_groups(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare set summaries within each group and emit a new group per cluster of candidate edges.

    The new group id is a hash of its members, so a cluster found several times is verified once.
    """

    def prefilter_group(table: pa.Table) -> pa.Table:
        table, group = _build_comparison_group(table, config)
        clusters = group.clusters()
        cluster_hashes = np.zeros(len(table), np.uint64)
        np.add.at(
            cluster_hashes, clusters, mix64(~table["node"].to_numpy().view(np.uint64))
        )
        group_ids = pa.array(cluster_hashes.view(np.int64)[clusters])
        regrouped = table.select(["node", "label"]).add_column(0, "meeting", group_ids)
        return regrouped.filter(np.bincount(clusters)[clusters] > 1)

    groups = members.join(sets.drop("shingles"), "node").groupBy("meeting")
    candidates = groups.applyInArrow(
        prefilter_group, "meeting long, node long, label long"
    )
    return candidates.distinct().withColumn("side", lit(False))


def _verify_edges(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each group and return the verified edges between labels.

    ``members`` has the columns ``(meeting, node, label, side)``.
    """

    def verify_group(table: pa.Table) -> pa.Table:
        table, group = _build_comparison_group(table, config)
        shingles = ShingleSets(*unpack(table["shingles"].combine_chunks(), np.uint64))
        edges = np.array(list(group.spanning_links(shingles)), np.int64).reshape(-1, 2)
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    groups = members.join(sets, "node").groupBy("meeting")
    return groups.applyInArrow(verify_group, "source long, target long")


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to another."""
    with scratch_space(texts.sparkSession) as persist_result:
        prefixes = materialize_to_parquet(_prefix_postings(nodes, config.min_matches))
        candidates = persist_result(_find_candidates(nodes, prefixes))
    sets = materialize_to_parquet(_load_shingle_sets(texts, candidates, config))
    hub_groups = materialize_to_parquet(_assign_hub_groups(candidates))
    hub_components = materialize_to_parquet(
        connected_components(
            _verify_edges(_hub_group_members(hub_groups), sets, config)
        )
    )

    unresolved = materialize_to_parquet(
        _find_unresolved_nodes(candidates, hub_groups, hub_components)
    )
    postings = materialize_to_parquet(
        _rare_shingle_postings(unresolved, sets, config.min_percent)
    )
    bucket_pairs = materialize_to_parquet(
        _build_bucket_pairs(
            materialize_to_parquet(_assign_buckets(postings, config.min_percent))
        )
    )
    prefiltered = materialize_to_parquet(
        _prefilter_groups(_block_pair_members(bucket_pairs), sets, config)
    )
    remaining_edges = _verify_edges(prefiltered, sets, config)
    return connected_components(
        remaining_edges.union(hub_components.select("node", "component"))
    ).drop("size")


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's id, hash, shingle count and group representative (``leader``).

    The representative is the first row of the group, or null for a row without duplicates.
    """
    texts = docs.select("doc_id", row_hash(docs).alias("row_hash"), "text")
    sketches = materialize_to_parquet(_compute_sketches(texts, config))
    nodes = materialize_to_parquet(_build_nodes(sketches))
    duplicate_nodes = materialize_to_parquet(
        nodes.join(_find_components(texts, nodes, config), "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "digest",
            "copies",
            "first",
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    digest_lookup = materialize_to_parquet(
        join_lookup(duplicate_nodes, representatives, "component").drop(
            "first", "component"
        )
    )
    return salted_join_by_count(sketches, digest_lookup, "digest", "copies", "left")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the row's connected component, including its own, and ``kept`` is true if it equals ``doc_id``.

    A null or blank text has no shingles and matches nothing. Every row is compared on its full
    text, so duplicate rows produce duplicate results. A row with a null id still joins its group,
    but ``component_id`` is null only if all ids in the group are null. Other columns are ignored,
    and empty input returns no rows.
    """
    component = coalesce("leader.doc_id", "doc_id")
    result_columns = component.alias("component_id"), component.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    with scratch_space(docs.sparkSession) as persist_result:
        annotated = _with_representatives(docs.select("doc_id", "text"), config)
        return persist_result(annotated.select("doc_id", "n_shingles", *result_columns))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row from each of the :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with nulls last. If several rows share that id or are
    exact duplicates, exactly one is kept. Null and blank texts belong to no group and are all kept.
    """
    is_representative = struct("doc_id", "row_hash") == struct(
        "leader.doc_id", "leader.row_hash"
    )
    with scratch_space(docs.sparkSession) as persist_result:
        duplicates = persist_result(
            _with_representatives(docs, config)
            .filter(col("leader").isNotNull())
            .groupBy("doc_id", "row_hash", is_representative.alias("leads"))
            .count()
            .filter(~col("leads") | (col("count") > 1))
        )
    marker_name = f"fate_{uuid4().hex}"
    marker = col(marker_name)
    marked = docs.join(
        broadcast_if_small(
            duplicates.select(struct("doc_id", "row_hash", "leads").alias(marker_name))
        ),
        col("doc_id").eqNullSafe(marker["doc_id"])
        & (row_hash(docs) == marker["row_hash"]),
        "left",
    )
    deduplicated = marked.filter(marker.isNull())
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            marked.filter(marker["leads"]).dropDuplicates([marker_name])
        )
    return deduplicated.drop(marker_name)


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
