"""Test mixing targets against SQL and hand-computed cases, and copy counts against rates."""

import struct
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    as_multiset,
    make_edge_case_docs,
    run_sql_definition,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    UNOPTIMIZED_CONF,
    assert_rows,
    read_non_null_rows,
    rows,
    settings,
)
from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.mixing import mix_sources, round_robin_weights, source_mix


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_source_mix_targets_match_sql_and_are_approximately_met(spark, large_dir):
    mix = source_mix(spark, large_dir).toArrow()
    docs = read_corpus_table(spark, large_dir, "documents")
    assert_rows(
        mix.drop_columns("taken"),
        rows(run_sql_definition("source_targets", documents=docs)),
    )
    assert all(
        sampled in (0, size, 2 * size, 3 * size) for _, size, _, _, sampled in rows(mix)
    )
    per_source = mix.group_by(["source_size", "target"]).aggregate([("taken", "sum")])
    for _, target, sampled in rows(per_source):
        assert sampled == pytest.approx(target, rel=0.25)


def test_source_mix_matches_python_reference(spark, sample_dir):
    data = read_non_null_rows(sample_dir, "documents", "doc_id", "text", "source")
    docs = [(n, len(tokenize_words(text)), source) for n, text, source in data]
    totals = Counter()
    for _, size, source in docs:
        totals[source] += size
    weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted(totals))
    }, {}
    while weights:
        per_weight = Fraction(
            totals.total() - sum(targets.values()), sum(weights.values())
        )
        shares = {source: weight * per_weight for source, weight in weights.items()}
        targets |= {
            s: 3 * totals[s] for s in shares if shares[s] > 3 * totals[s]
        } or shares
        weights = {
            source: weights[source] for source in weights.keys() - targets.keys()
        }

    def count_copies(doc_id: int, source: str) -> int:
        full_copies, fraction = divmod(Fraction(targets[source], totals[source]), 1)
        doc_hash = xxh64_intdigest(
            struct.pack("<q", doc_id), xxh64_intdigest(bytes(4), 42)
        )
        return full_copies + (Fraction(doc_hash, 2**64) < fraction)

    assert_rows(
        source_mix(spark, sample_dir),
        [
            (n, size, totals[s], float(targets[s]), size * count_copies(n, s))
            for n, size, s in docs
        ],
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", *(f"s{i:03}" for i in range(200)), "Ａ", "\U0001f354", None]
    docs = documents(spark, [(1, "word", source) for source in sources * 2])
    with settings(spark, UNOPTIMIZED_CONF):
        assert rows(round_robin_weights(docs)) == [
            (s, n % 3 + 1) for n, s in enumerate(sources)
        ]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 1, "small": 10, "large": 80, "unwanted": 9, "wordless": 0}
    docs = documents(
        spark, [(n, "w " * size, s) for n, (s, size) in enumerate(sizes.items())]
    )
    weights = make_weights_df(spark, tiny=2, small=1, large=1, wordless=5, absent=9)
    mix = mix_sources(docs, weights, keep_unused=True)
    targets = dict(rows(mix.select("source", "target")))
    assert targets == {
        "tiny": 3,
        "small": 30,
        "large": 67,
        "unwanted": 0,
        "wordless": 0,
    }
    copy_counts = dict(rows(mix.groupBy("source").agg(count("copy"))))
    assert [copy_counts[source] for source in ("tiny", "small", "unwanted")] == [
        3,
        3,
        0,
    ]


def test_oversized_total_share_caps_every_source(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "a b c d e f g", "y")])
    mix = mix_sources(docs, make_weights_df(spark, x=1, y=3), total_share=9)
    assert rows(mix.select("doc_id", "copy")) == [
        (n, copy) for n in (1, 2) for copy in (1, 2, 3)
    ]


def test_hot_source_avoids_partition_skew_and_sampling_is_unbiased(spark):
    source = when(col("id") % 3 == 0, "hot").otherwise("rest").alias("source")
    docs = spark.range(0, 60_000, numPartitions=16).select(
        col("id").alias("doc_id"), lit("word").alias("text"), source
    )
    with settings(spark, UNOPTIMIZED_CONF):
        mix = mix_sources(docs, make_weights_df(spark, hot=3, rest=1))
        assert_no_python_udfs(mix)
        assignments = rows(mix.select("doc_id", spark_partition_id()))
    copy_counts = Counter(doc_id for doc_id, _ in assignments if doc_id % 3 == 0)
    assert Counter(copy_counts.values()) == pytest.approx(
        {2: 15_000, 3: 5_000}, abs=250
    )
    assert (
        max(Counter(partition for _, partition in assignments).values())
        < len(assignments) / 4
    )

    rerun, reseeded = (
        mix_sources(docs, make_weights_df(spark, hot=3, rest=1), seed=s) for s in (0, 1)
    )
    assert rows(rerun.select("doc_id")) == [row[:1] for row in assignments]
    assert rows(rerun.select("doc_id")) != rows(reseeded.select("doc_id"))


def test_edge_case_rows_with_null_source_use_its_sampling_rate(spark, rng):
    data = make_edge_case_docs(rng)
    docs = with_conflicting_columns(documents(spark, [(*row, None) for row in data]))
    mix = mix_sources(docs, round_robin_weights(docs), total_share=2)
    expected = [
        (doc_id, len(tokenize_words(text)), "own draw") for doc_id, text in data
    ]
    assert_rows(mix.select("doc_id", "size", "draw"), expected * 2)


def test_rows_with_duplicate_or_null_ids_are_reported_separately(spark, tmp_path):
    data = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "y"), (None, "d", "y")]
    data += [(2, "w " * 99, "z"), (3, None, None)]
    documents(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    mix = (
        source_mix(spark, str(tmp_path))
        .filter("size < 99")
        .select("doc_id", "size", "taken")
    )
    assert as_multiset(mix) == {(1, 2, 6): 2, (None, 1, 3): 2, (3, 0, 0): 1}


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert rows(mix_sources(docs, round_robin_weights(docs))) == []
