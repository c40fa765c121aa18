"""Exact support counts for item pairs and frequent itemsets of any size.

Exploding each basket into pairs would make the shuffle quadratic in basket size. Instead, each task
pre-aggregates one chunk of baskets at a time and shuffles one count per itemset and chunk. Pairs
are counted item by item, and larger itemsets by intersecting per-item bitmaps.

A basket is a row with a column ``items``, an array of distinct non-null values.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from visitlens.sources.workspace import checkpoint_to_shared_dir

_BATCHES_PER_CHUNK = 16
_ITEMS_PER_BROADCAST = 500_000


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``(items, baskets)`` counts for each co-occurring pair, with ``items`` ascending.

    Each item is paired with the items that follow it in its baskets. Task memory is proportional to
    chunk size, and pairs that never co-occur cost nothing, so the catalogue can be any size.
    """

    def count_chunk(chunk: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
        encoded = pc.dictionary_encode(pc.list_flatten(chunk)).combine_chunks()
        item_ids = encoded.indices.to_numpy()
        sizes = pc.list_value_length(chunk).to_numpy()
        basket_ends = np.repeat(np.cumsum(sizes), sizes)
        positions_by_item = np.split(
            np.argsort(item_ids), np.cumsum(np.bincount(item_ids))[:-1]
        )
        for item_id, positions in enumerate(positions_by_item):
            ends = basket_ends[positions]
            num_after = ends - positions - 1
            indices = np.repeat(ends - np.cumsum(num_after), num_after) + np.arange(
                num_after.sum()
            )
            paired_ids, counts = np.unique(item_ids[indices], return_counts=True)
            pairs = np.column_stack(
                [np.full_like(paired_ids, item_id), paired_ids]
            ).ravel()
            offsets = np.arange(0, len(pairs) + 1, 2)
            items = pa.ListArray.from_arrays(offsets, encoded.dictionary.take(pairs))
            yield pa.record_batch({"items": items, "baskets": counts})

    return _sum_chunk_counts(
        baskets.select(sort_array("items").alias("items")), count_chunk
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    items_per_broadcast: int = _ITEMS_PER_BROADCAST,
) -> DataFrame:
    """Return ``(items, baskets)`` for itemsets of size >= 2 in at least ``min_baskets`` baskets.

    Itemsets are mined level by level, with one pass over the baskets per size (count distribution;
    Agrawal and Shafer, 1996). Unlike FP-growth, this never sends all baskets of a popular item to
    one task. Filter infrequent items out of the baskets and checkpoint them first.

    Candidates are broadcast for each pass. If a level's candidates contain more than
    ``items_per_broadcast`` items, they are split across several passes.
    """

    def checkpoint_frequent(counts: DataFrame) -> DataFrame:
        return checkpoint_to_shared_dir(counts.filter(col("baskets") >= min_baskets))

    levels = [checkpoint_frequent(count_pairs(baskets))]
    while True:
        prefix_groups = _group_by_prefix(levels[-1])
        (num_items,) = prefix_groups.agg(F.sum(size("stem") + size("tails"))).first()
        if not num_items:
            return reduce(DataFrame.unionByName, levels)
        num_passes = math.ceil(num_items / items_per_broadcast)
        pass_results = []
        for pass_id in range(num_passes):
            bucket = prefix_groups.filter(
                pmod(xxhash64("stem"), lit(num_passes)) == pass_id
            )
            candidates = baskets.sparkSession.sparkContext.broadcast(bucket.collect())
            pass_results.append(
                checkpoint_frequent(_count_candidates(baskets, candidates))
            )
            candidates.unpersist()
        levels.append(reduce(DataFrame.unionByName, pass_results))


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group itemsets into a shared prefix (``stem``) and their single-item suffixes (``tails``).

    An itemset at the next level can be frequent only if it is a prefix plus two of its suffixes.
    """
    return (
        itemsets.groupBy(F.slice("items", 1, size("items") - 1).alias("stem"))
        .agg(sort_array(collect_list(element_at("items", -1))).alias("tails"))
        .filter(size("tails") > 1)
    )


def _count_candidates(baskets: DataFrame, prefix_groups: Broadcast) -> DataFrame:
    """Count the support of each candidate formed from a group's prefix and two of its suffixes.

    The helpers are nested so they are pickled by value and executors don't need this package.
    """

    def build_bitmaps(chunk: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
        """Return the chunk's sorted distinct items and a basket membership bitmap for each."""
        items = pc.list_flatten(chunk)
        unique_items = pc.unique(items).sort()
        basket_ids = pc.list_parent_indices(chunk).to_numpy().astype(np.uint64)
        bitmaps = np.zeros((len(unique_items), len(chunk) // 64 + 1), np.uint64)
        word_indices = (pc.index_in(items, unique_items).to_numpy(), basket_ids // 64)
        np.bitwise_or.at(bitmaps, word_indices, np.uint64(1) << (basket_ids % 64))
        return unique_items, bitmaps

    def count_prefix_group(
        bitmaps: np.ndarray, prefix_ids: list[int], suffix_ids: np.ndarray
    ):
        """Yield itemsets, as rows of item IDs, with their support counts."""
        matches = bitmaps[suffix_ids] & np.bitwise_and.reduce(bitmaps[prefix_ids])
        for i in range(len(suffix_ids) - 1):
            counts = np.bitwise_count(matches[i] & matches[i + 1 :]).sum(
                axis=1, dtype=np.int64
            )
            paired_ids = suffix_ids[i + 1 :][counts > 0]
            prefixes = np.tile([*prefix_ids, suffix_ids[i]], (len(paired_ids), 1))
            yield np.column_stack([prefixes, paired_ids]), counts[counts > 0]

    def count_chunk(chunk: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
        unique_items, bitmaps = build_bitmaps(chunk)
        index = {item: item_id for item_id, item in enumerate(unique_items.to_pylist())}
        results = []
        for prefix, suffixes in prefix_groups.value:
            if all(item in index for item in prefix):
                suffix_ids = np.array(
                    [index[item] for item in suffixes if item in index], np.int64
                )
                results += count_prefix_group(
                    bitmaps, [index[item] for item in prefix], suffix_ids
                )
        if results:
            itemsets, counts = map(np.concatenate, zip(*results))
            offsets = np.arange(0, itemsets.size + 1, itemsets.shape[1])
            items = pa.ListArray.from_arrays(
                offsets, unique_items.take(itemsets.ravel())
            )
            yield pa.record_batch({"items": items, "baskets": counts})

    return _sum_chunk_counts(baskets, count_chunk)


def _sum_chunk_counts(baskets: DataFrame, count_chunk: Callable) -> DataFrame:
    """Sum the partial ``(items, baskets)`` counts that ``count_chunk`` yields for each chunk."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch["items"] for batch in islice(batches, _BATCHES_PER_CHUNK)
        ]:
            yield from count_chunk(pa.chunked_array(chunk))

    schema = f"items {baskets.schema['items'].dataType.simpleString()}, baskets long"
    return (
        baskets.filter(size("items") > 1)
        .select("items")
        .mapInArrow(count_partition, schema)
        .groupBy("items")
        .agg(F.sum("baskets").alias("baskets"))
    )
