"""Tests for the FM-index and passage matching against a pure Python sliding-window reference."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_docs,
    list_shared_files,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, read_non_null_rows, executed_plan, rows
from visitlens.llm import decontamination
from visitlens.llm.arrays import lengths_to_offsets
from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.decontamination import (
    benchmark_contamination,
    decontaminate,
    find_benchmark_passages,
)
from visitlens.llm.fm_index import FMIndex

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SMALL_BLOCK_OPTIONS = {"shard_bytes": 200, "benchmark_bytes": 40}


def items(spark, records):
    return spark.createDataFrame(records, "item_id long, text string")


def sliding_window_reference(docs: list[tuple], benchmark: list[tuple], window: int):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        if words := tokenize_words(text, WORD_PATTERN):
            for start in range(max(1, len(words) - window + 1)):
                ngram_index[*words[start : start + window]].add(
                    "" if item_id is None else str(item_id)
                )
    for doc_id, text in docs:
        words = tokenize_words(text, WORD_PATTERN)
        hits = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hits), sorted(matched_ids), 0 < 20 * len(
            hits
        ) >= len(words)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1, max_size=8
    ),
    st.integers(1, 20),
)
def test_index_finds_every_occurrence(symbols, phrases, sample_interval):
    index = FMIndex(np.array(symbols, int), 5, sample_interval)
    offsets = lengths_to_offsets([len(phrase) for phrase in phrases])
    ranges = index.search(np.concatenate(phrases), offsets[:-1], offsets[1:])
    matches = [
        (n, pos)
        for n, bounds in enumerate(ranges.T)
        for pos in index.locate(np.arange(*bounds))
    ]
    assert sorted(matches) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    docs = read_non_null_rows(sample_dir, "documents", "doc_id", "text")
    benchmark = read_non_null_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in sliding_window_reference(docs, benchmark, 13)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_contamination(spark, sample_dir).drop("spans"), expected)


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_BLOCK_OPTIONS, SMALL_BLOCK_OPTIONS | {"broadcast_bytes": 100}]
)
def test_edge_cases_match_reference_for_any_shard_and_block_size(spark, rng, sizes):
    def make_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "\n"], k=n_words)
        return "".join(rng.choice("aAbcdéÉ7") + separator for separator in separators)

    docs = [
        *make_edge_case_docs(rng),
        *((n, make_text(rng.randrange(60))) for n in range(100)),
    ]
    docs.append((100, "a " * 20_000))
    benchmark = [(n, make_text(rng.randrange(3, 9))) for n in range(12)]
    benchmark += [(2, "a a a a"), (None, "b é"), (20, None), (21, " ?! "), benchmark[0]]
    docs_df = with_conflicting_columns(documents(spark, docs))
    result = find_benchmark_passages(
        docs_df, items(spark, benchmark), window=4, **sizes
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        sliding_window_reference(docs, benchmark, 4),
    )


def test_five_blocks_use_one_scan_and_one_index_and_write_no_files(
    spark, sample_dir, monkeypatch
):
    index_count = spark.sparkContext.accumulator(0)

    class CountedIndex(FMIndex):
        def __init__(self, *args):
            index_count.add(1)
            super().__init__(*args)

    monkeypatch.setattr(decontamination, "FMIndex", CountedIndex)
    benchmark = read_non_null_rows(sample_dir, "benchmark", "item_id", "text")
    block_bytes = sum(len(text) for _, text in benchmark) // 5
    tables = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    files_before = list_shared_files(spark)
    result = find_benchmark_passages(*tables, benchmark_bytes=block_bytes)
    result = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    docs = read_non_null_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(result, sliding_window_reference(docs, benchmark, 13))
    assert index_count.value == 1 and list_shared_files(spark) <= files_before
    plan = executed_plan(result)
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_finds_every_window_for_any_item_length(spark, window):
    texts = [[f"i{length}w{word}" for word in range(length)] for length in range(1, 30)]
    benchmark = list(enumerate(map(" ".join, texts)))
    window_starts = [(words, pos) for words in texts for pos in range(len(words))]
    docs = [
        (n, " ".join(words[pos : pos + window]))
        for n, (words, pos) in enumerate(window_starts)
    ]
    result = find_benchmark_passages(
        documents(spark, docs), items(spark, benchmark), window=window
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_rows(
        result.select(*columns), sliding_window_reference(docs, benchmark, window)
    )


def test_removes_overlapping_hits_as_one_span_and_drops_documents_at_five_percent(
    spark,
):
    benchmark = items(spark, [(1, "one two"), (2, "two três")])
    docs = [
        (1, "\U0001f354 (One, TWO três) end" + " w" * 56),
        (2, "\U0001f354 (One, TWO três) end" + " w" * 55),
        (3, "ends with one"),
        (4, "two begins the next"),
    ]
    result = decontaminate(documents(spark, docs).coalesce(1), benchmark)
    clean_text = "\U0001f354 () end" + " w" * 56
    assert rows(result.select("doc_id", "text", "n_chars", "spans")) == [
        (
            1,
            clean_text,
            len(clean_text),
            [{"start": 3, "end": 16, "first_word": 1, "end_word": 4}],
        ),
        *((doc_id, text, len(text), []) for doc_id, text in docs[2:]),
    ]


def test_empty_tables(spark):
    clean = find_benchmark_passages(documents(spark, [(1, "a b")]), items(spark, []))
    assert rows(clean.select("n_words", "n_hit", "item_ids", "contaminated")) == [
        (2, 0, [], False)
    ]
    assert rows(decontaminate(documents(spark, []), items(spark, [(1, "a b")]))) == []
