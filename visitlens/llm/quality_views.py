"""Sparse feature extraction for the two document views: text content and page metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, xxhash64

from visitlens.llm.arrays import (
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
    pack,
    unpack,
)
from visitlens.llm.fitting import SparseRows
from visitlens.llm.words import WHITESPACE, split_words

NUM_FEATURES = 1 << 16

_ENTRY_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])

# Content view layout: one column per byte value, two repetition features, then hashed words.
_REUSED, _STUTTERED, _FIRST_WORD = 256, 257, 258


def _pack_features(
    flat_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    """Pack values indexed by ``row * NUM_FEATURES + column`` into one binary value per row."""
    order = np.argsort(flat_indices, kind="stable")
    entries = np.empty(len(flat_indices), _ENTRY_DTYPE)
    entries["column"], entries["value"] = (
        flat_indices[order] % NUM_FEATURES,
        values[order],
    )
    return pack(
        entries,
        np.searchsorted(flat_indices[order], NUM_FEATURES * np.arange(num_rows + 1)),
    )


def to_sparse_rows(view: pa.Array) -> SparseRows:
    """Unpack a view into a sparse feature matrix."""
    entries, offsets = unpack(view, _ENTRY_DTYPE)
    columns = entries["column"].astype(np.intp)
    values = entries["value"].astype(np.float32)
    return SparseRows(columns, values, offsets, NUM_FEATURES)


def content_view(texts: pa.Array) -> pa.Array:
    """Compute square-root-scaled relative frequencies of bytes, hashed words and word repeats."""
    num_rows = len(texts)
    data, text_offsets = flatten_bytes(texts)
    byte_counts = np.bincount(offsets_to_row_indices(text_offsets) << 8 | data)
    byte_keys = np.flatnonzero(byte_counts)
    byte_freqs = byte_counts[byte_keys] / np.diff(text_offsets)[byte_keys >> 8]

    words = split_words(texts, WHITESPACE)
    hashes, vocab_indices = words.vocabulary()
    lengths = np.maximum(words.counts, 1)
    row_indices = offsets_to_row_indices(words.offsets)
    buckets = (_FIRST_WORD + hashes % (NUM_FEATURES - _FIRST_WORD)).astype(np.int64)
    token_keys = row_indices * NUM_FEATURES + buckets[vocab_indices]
    word_keys, word_counts = np.unique(token_keys, return_counts=True)
    repeats = np.bincount(word_keys // NUM_FEATURES, word_counts - 1, num_rows)
    adjacent_repeats = np.bincount(
        row_indices[1:][token_keys[1:] == token_keys[:-1]], minlength=num_rows
    )

    row_starts = NUM_FEATURES * np.arange(num_rows)
    flat_indices = [
        (byte_keys >> 8) * NUM_FEATURES + (byte_keys & 255),
        row_starts + _REUSED,
        row_starts + _STUTTERED,
        word_keys,
    ]
    word_freqs = word_counts / lengths[word_keys // NUM_FEATURES]
    freqs = [byte_freqs, repeats / lengths, adjacent_repeats / lengths, word_freqs]
    return _pack_features(
        np.concatenate(flat_indices), np.sqrt(np.concatenate(freqs)), num_rows
    )


def metadata_tags(columns: Sequence[str]) -> Column:
    """Return an array with a hash of each column's name and value. Null is its own category."""
    tags = (xxhash64(lit(name), col(name).cast("string")) for name in columns)
    return array(*tags).cast("array<long>")


def metadata_view(texts: pa.Array, tags: pa.Array) -> pa.Array:
    """Build hashed features from :func:`metadata_tags` and binned size, layout and compressibility.

    None of these features encode the specific words on the page.
    """
    codec = pa.Codec("zstd", compression_level=1)
    text_bytes = texts.cast(pa.binary()).fill_null(b"")
    size = pc.binary_length(text_bytes).to_numpy() + 1
    compressed_size = np.array(
        [len(codec.compress(page)) for page in text_bytes.to_pylist()]
    )
    num_lines, num_words = (
        pc.count_substring(text_bytes, sep).to_numpy() + 1 for sep in ("\n", " ")
    )

    # Also cross each bucket with the size bucket, since typical values depend on document size.
    buckets = np.log2([size / num_lines, size / num_words, size / compressed_size]) * [
        [1],
        [8],
        [8],
    ]
    buckets = np.floor(buckets).astype(np.int64) * 128
    size_bucket = np.log2(size).astype(np.int64) + 1
    feature_ids = np.vstack(
        [size_bucket, buckets, buckets + size_bucket]
    ).T * 8 + np.arange(7)
    tag_hashes = (
        tags.flatten().to_numpy().reshape(len(texts), len(tags[0]) if len(texts) else 0)
    )

    columns = (
        mix64(np.hstack([feature_ids, tag_hashes]).astype(np.uint64)) % NUM_FEATURES
    )
    flat_indices = (
        columns.astype(np.int64) + NUM_FEATURES * np.arange(len(texts))[:, None]
    ).ravel()
    return _pack_features(flat_indices, np.ones(len(flat_indices)), len(texts))
