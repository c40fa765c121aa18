"""Detect and remove benchmark passages using an FM-index over each corpus shard.

The benchmark is split into blocks by size and broadcast. Each task indexes its documents one shard
at a time and searches that index for the phrases of every block, so no document text is shuffled.
Words are compared byte for byte, never by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from visitlens.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from visitlens.llm.corpus import (
    with_arrow_columns,
    quoted_columns,
    read_corpus_table,
    with_updated_text,
)
from visitlens.llm.fm_index import SEPARATOR, FMIndex
from visitlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from visitlens.operators.joins import salted_join
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

_SPANS_TYPE = "array<struct<start:int, end:int, first_word:int, end_word:int>>"
_HITS_SCHEMA = f"item_ids array<string>, spans {_SPANS_TYPE}"
_BLOCK_SCHEMA = (
    "item_ids array<string>, counts array<long>, vocabulary array<binary>, words binary"
)


def _encode_benchmark_block(items: pa.Table) -> pa.Table:
    """Pack a block of benchmark items into one row with dictionary-encoded ``words``."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.spellings)
    block = {
        "item_ids": items["item_id"].to_pylist(),
        "counts": words.counts,
        "vocabulary": pa.scalar(encoded.dictionary.to_pylist(), pa.list_(pa.binary())),
        "words": encoded.indices.to_numpy().tobytes(),
    }
    return pa.Table.from_pylist([block])


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items encoded in one index's alphabet. Item ``i`` has ``counts[i]`` symbols."""

    symbols: np.ndarray
    counts: np.ndarray

    def found_windows(self, index: FMIndex, window: int) -> np.ndarray:
        """Return the item, length and suffix array range of each matching window, as four rows.

        Items are split into half-window seeds, so every window contains a full seed. Few seeds
        match, and only the windows around those are searched.
        """
        offsets = lengths_to_offsets(self.counts)
        lengths = np.clip(self.counts, 1, window)
        strides = (lengths + 1) // 2
        seed_counts = self.counts // strides
        items = offsets_to_row_indices(lengths_to_offsets(seed_counts))
        starts = offsets[items] + strides[items] * concat_ranges(
            0 * seed_counts, seed_counts
        )
        low, high = index.search(self.symbols, starts, starts + strides[items])

        items = items[low < high]
        starts = starts[low < high]
        first = np.maximum(starts - strides[items] + 1, offsets[items])
        end = np.clip(offsets[items + 1] - lengths[items] + 1, first, starts + 1)
        items = np.repeat(items, end - first)
        starts = concat_ranges(first, end)
        low, high = index.search(self.symbols, starts, starts + lengths[items])
        return np.stack([items, lengths[items], low, high])[:, low < high]


class _ShardIndex:
    """A word-level FM-index over one shard of documents.

    Words absent from every benchmark block can never match, so they are indexed as separators.
    This keeps the wavelet tree shallow.
    """

    def __init__(self, words: TokenizedTexts, blocks: pa.Table):
        encoded = pc.dictionary_encode(words.spellings)
        block_word_ids = pc.index_in(
            pc.list_flatten(blocks["vocabulary"]), encoded.dictionary
        )
        shared_ids = distinct(block_word_ids.drop_null().to_numpy())
        id_to_symbol = np.full(len(encoded.dictionary) + 1, SEPARATOR, np.int32)
        id_to_symbol[shared_ids] = np.arange(len(shared_ids)) + 1
        symbols = np.insert(
            id_to_symbol[encoded.indices.to_numpy()], words.offsets[1:], SEPARATOR
        )

        self._index = FMIndex(symbols, len(shared_ids) + 1)
        self._blocks = blocks
        self._text_ends = words.offsets[1:] + np.arange(len(words.counts))
        sizes = pc.list_value_length(blocks["vocabulary"]).to_numpy()
        self._translations = np.split(
            id_to_symbol[block_word_ids.fill_null(-1).to_numpy()], np.cumsum(sizes)
        )

    def findings(
        self, window: int
    ) -> Iterator[tuple[np.ndarray, list[tuple[int, str]]]]:
        """Yield each block's matched word ranges and distinct (text index, item id) pairs."""
        for block_idx, id_to_symbol in zip(
            range(len(self._blocks)), self._translations
        ):
            item_ids, counts, _, words = (
                column[block_idx] for column in self._blocks.columns
            )
            symbols = id_to_symbol[np.frombuffer(words.as_buffer(), np.int32)]
            matches = _BenchmarkBlock(symbols, counts.values.to_numpy()).found_windows(
                self._index, window
            )

            # Deduplicate windows so a phrase shared by several items is located only once.
            (lengths, low, high), phrase_ids = np.unique(
                matches[1:], axis=1, return_inverse=True
            )
            positions = self._index.locate(concat_ranges(low, high))
            text_indices = np.searchsorted(self._text_ends, positions)
            hit_phrase_ids = offsets_to_row_indices(lengths_to_offsets(high - low))
            hits = _merge_intervals(
                positions - text_indices,
                positions - text_indices + lengths[hit_phrase_ids],
            )
            pairs = _join_on_key(hit_phrase_ids, text_indices, phrase_ids, matches[0])
            yield hits, [
                (text_idx, item_ids[item_idx].as_py()) for text_idx, item_idx in pairs
            ]


def _join_on_key(
    keys: np.ndarray,
    values: np.ndarray,
    other_keys: np.ndarray,
    other_values: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Inner-join two sets of key-value arrays and return the distinct value pairs."""

    def deduplicate_pairs(
        high: np.ndarray, low: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(distinct(high << 32 | low), 1 << 32)

    keys, values = deduplicate_pairs(keys, values)
    other_keys, other_values = deduplicate_pairs(other_keys, other_values)
    starts, ends = np.searchsorted(other_keys, [keys, keys + 1])
    pairs = deduplicate_pairs(
        np.repeat(values, ends - starts), other_values[concat_ranges(starts, ends)]
    )
    return zip(*(column.tolist() for column in pairs))


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping half-open intervals and return sorted starts and ends as two rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.stack(
        [np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])]
    )


def _search_shard(
    blocks: Broadcast, window: int, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> dict:
    """Search a shard for ``blocks`` and merge the hits with the previous item ids and spans."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    items_by_text = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
    previous = spans.flatten()
    offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    hits = [
        offsets + np.stack([previous.field("first_word"), previous.field("end_word")])
    ]
    for block_hits, pairs in _ShardIndex(words, blocks.value).findings(window):
        hits.append(block_hits)
        for text_idx, item_id in pairs:
            items_by_text[text_idx].add(item_id)

    starts, ends = _merge_intervals(*np.hstack(hits))
    text_indices = words.texts_of(starts)
    word_spans = np.stack([starts, ends]) - words.offsets[text_indices]
    merged_spans = [[] for _ in range(len(texts))]
    for text_idx, *span in zip(
        text_indices, *words.character_spans(starts, ends - 1), *word_spans
    ):
        merged_spans[text_idx].append(tuple(span))
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        "item_ids": [sorted(ids) for ids in items_by_text],
        "spans": merged_spans,
    }


def _search_documents(
    docs: DataFrame,
    blocks: DataFrame,
    previous_hits: Column,
    window: int,
    shard_bytes: int,
) -> tuple[DataFrame, Broadcast]:
    """Broadcast ``blocks``, search the documents and merge the results with ``previous_hits``."""
    blocks_bc = docs.sparkSession.sparkContext.broadcast(blocks.toArrow())
    search = partial(_search_shard, blocks_bc, window)
    schema = f"n_words long, n_hit long, {_HITS_SCHEMA}"
    inputs = "text", previous_hits["item_ids"], previous_hits["spans"]
    return (
        with_arrow_columns(docs, search, schema, *inputs, slice_bytes=shard_bytes),
        blocks_bc,
    )


def _hits_by_digest(
    docs: DataFrame, batches: list[DataFrame], *options: int
) -> DataFrame:
    """Search each batch of blocks and aggregate ``hits`` by the ``digest`` of each matched text."""
    batch_hits = []
    for blocks in batches:
        annotated, blocks_bc = _search_documents(
            docs.select("text"), blocks, _null_hits(), *options
        )
        by_text = annotated.filter("n_hit > 0").groupBy(
            sha2("text", 256).alias("digest")
        )
        agg_exprs = (F.first(column).alias(column) for column in ("item_ids", "spans"))
        batch_hits.append(materialize_to_parquet(by_text.agg(*agg_exprs)))
        blocks_bc.destroy()
    hits = (
        flatten(collect_list(column)).alias(column) for column in ("item_ids", "spans")
    )
    by_digest = reduce(DataFrame.union, batch_hits).groupBy("digest")
    return by_digest.agg(struct(*hits).alias("hits"))


def _null_hits() -> Column:
    return lit(None).cast(f"struct<{_HITS_SCHEMA}>")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 4 << 20,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each document with the passages that match a benchmark ``(item_id, text)``.

    Words are split on ASCII punctuation, spaces and control characters, and A-Z is lowercased.
    A phrase is ``window`` consecutive words of an item, or all of a shorter item. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the count inside matched phrases;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``spans``: the merged matches, as zero-based, half-open code point and word offsets;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of the words.

    The benchmark is measured and split into blocks of about ``benchmark_bytes``. The first
    ``broadcast_bytes`` take one corpus scan. Each additional batch of that size takes another
    scan, from which only the hits are materialised.

    Each row is evaluated on its full text, regardless of its id or any duplicates. Null and empty
    texts have no words in either input. Duplicate item ids are listed once, and a null id is listed
    as ''. The added columns overwrite any with the same name. An empty benchmark produces no
    matches, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, "text").filter(col("text").isNotNull()).distinct()
    [total_bytes] = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()
    n_passes = max(1, math.ceil((total_bytes or 0) / broadcast_bytes))
    blocks_per_pass = max(1, math.ceil((total_bytes or 0) / n_passes / benchmark_bytes))
    bucketed = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), n_passes * blocks_per_pass)
    )
    *extra_batches, last_batch = (
        bucketed.filter(col("block") % n_passes == n)
        .groupBy("block")
        .applyInArrow(_encode_benchmark_block, _BLOCK_SCHEMA)
        for n in range(n_passes)
    )

    temp_column = f"hits_{uuid4().hex}"
    previous_hits = _null_hits()
    if extra_batches:
        with scratch_space(docs.sparkSession) as persist:
            hits = persist(_hits_by_digest(docs, extra_batches, window, shard_bytes))
        doc_and_key = struct(*quoted_columns(docs)).alias("doc"), sha2(
            "text", 256
        ).alias("digest")
        joined = salted_join(docs.select(*doc_and_key), hits, "digest", "left")
        docs = joined.select("doc.*", col("hits").alias(temp_column))
        previous_hits = col(temp_column)
    docs = _search_documents(docs, last_batch, previous_hits, window, shard_bytes)[
        0
    ].drop(temp_column)

    n_hit = col("n_hit")
    meets_threshold = 100 * n_hit >= min_percent * col("n_words")
    return docs.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    See :func:`find_benchmark_passages` for options and edge cases. Its columns are retained and
    describe the original text. Documents without a match are unchanged.
    """
    annotated = find_benchmark_passages(docs, benchmark, **options)
    clean_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("text")),
        lambda start, end: substring("text", start + 1, end - start),
    )
    retained_docs = annotated.filter(~col("contaminated"))
    return with_updated_text(
        retained_docs, array_join(clean_segments, ""), col("n_hit") > 0
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and matched spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
