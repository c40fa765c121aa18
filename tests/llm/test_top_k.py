"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.support import run_sql_definition
from tests.support import rows
from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.sorted_lists import SortedLists
from visitlens.llm.top_k import nearest_embeddings, top_k_inner_products


def make_vectors_df(spark, data):
    return spark.createDataFrame(data, "vec_id long, vector array<long>")


def test_nearest_embeddings_match_sql_reference(spark, large_dir):
    embeddings = read_corpus_table(spark, large_dir, "embeddings")
    actual = nearest_embeddings(spark, large_dir).toArrow()
    expected = run_sql_definition("nearest_embeddings", embeddings=embeddings)
    assert (actual.schema.types, rows(actual)) == (
        expected.schema.types,
        rows(expected),
    )


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize(("k", "shard_rows"), [(1, 1000), (5, 40), (7, 3)])
def test_tie_break_prefers_smaller_id_for_any_shard_size(
    spark, rng, k, shard_rows, exclude_self
):
    ids = rng.sample(range(-500, 500), 150)
    data = [
        (n, [2, 2, -1] if n % 3 == 0 else rng.choices(range(-2, 3), k=3)) for n in ids
    ]
    data[0] = (ids[0], [0, 0, 0])
    expected = []
    for query_id, query in data[:40]:
        scored = [
            (-np.dot(query, v), n)
            for n, v in data
            if not (exclude_self and n == query_id)
        ]
        expected += [
            (query_id, r, n, -s) for r, (s, n) in enumerate(sorted(scored)[:k], start=1)
        ]
    input_dfs = make_vectors_df(spark, data[:40]), make_vectors_df(spark, data)
    options = {"exclude_self": exclude_self, "shard_rows": shard_rows, "block_rows": 25}
    options["broadcast_bytes"] = 1000 if k == 5 else 10**6
    assert rows(top_k_inner_products(*input_dfs, k, **options)) == sorted(expected)


def test_injected_neighbours_of_mixed_sign_queries_let_every_shard_stop_early():
    rng = np.random.default_rng(0)
    queries = rng.choice([-1, 1], (6, 32)) * rng.integers(20, 50, (6, 32))
    matching_shard, other_shard = 1000 + rng.integers(-50, 50, (2, 4000, 32))
    matching_shard[:18] = (
        1000 + 3 * np.repeat(queries, 3, axis=0) + rng.integers(-5, 5, (18, 32))
    )
    no_exclusions = np.full(6, -1)
    thresholds = (
        SortedLists(matching_shard).scout(queries, no_exclusions, 3).min(axis=1)
    )

    for vectors, expected in [
        (matching_shard, [(n // 3, n) for n in range(18)]),
        (other_shard, []),
    ]:
        depths, *pairs = zip(
            *SortedLists(vectors).finalists(queries, no_exclusions, 3, thresholds)
        )
        assert (
            sorted(zip(*map(np.concatenate, pairs))) == expected and max(depths) < 0.1
        )


def test_random_vector_search_stops_early_and_returns_only_top_k():
    queries, vectors = np.split(
        np.random.default_rng(0).normal(0, 1000, (3050, 64)).round(), [50]
    )
    batches = SortedLists(vectors).finalists(
        queries, np.full(50, -1), 5, np.full(50, -np.inf)
    )
    depths, query_ids, candidate_ids = zip(*batches)
    expected_ids = np.argsort(-queries @ vectors.T, axis=1)[:, :5]
    assert sorted(zip(np.concatenate(query_ids), np.concatenate(candidate_ids))) == [
        (query_id, vec_id)
        for query_id, ids in enumerate(expected_ids)
        for vec_id in sorted(ids)
    ]
    assert (
        np.average(np.array(depths) < 1, weights=[len(batch) for batch in query_ids])
        > 0.8
    )


@pytest.mark.parametrize("base", [0, 2**17, 2**19, 2**24, 2**40])
@pytest.mark.parametrize("k", [1, 4])
def test_distinguishes_adjacent_scores_in_single_and_double_precision(base, k):
    rng = np.random.default_rng(0)
    vectors = base * rng.integers(-1, 2, (1003, 4)) + rng.integers(-2, 3, (1003, 4))
    queries = rng.integers(-3, 4, (70, 4))
    excluded = rng.integers(0, 1003, 70)
    _, *pairs = zip(
        *SortedLists(vectors).finalists(queries, excluded, k, np.full(70, -np.inf))
    )
    candidates = set(zip(*map(np.concatenate, pairs)))
    for query_id, scores in enumerate(queries @ vectors.T):
        order = np.argsort(-scores, kind="stable")
        assert {
            (query_id, vec_id) for vec_id in order[order != excluded[query_id]][:k]
        } <= candidates
    assert len(candidates) < 2 * k * len(queries)


def test_ignores_invalid_vectors_and_pads_short_vectors(spark, tmp_path):
    data = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0]),
        (None, [1.0]),
    ]
    data += [(50, None), (100, [1.0, None]), (4, [math.nan]), (5, [-math.inf])]
    data += [(6, [1.0, 0.0, 1e17]), (7, [-1.0, 0.0, -3e38]), (8, [-1e30])]
    embeddings = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    embeddings.selectExpr("*", "1 vector", "2 id").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = [row[2:] for row in rows(nearest_embeddings(spark, str(tmp_path)))]
    assert actual == [(6, 65_536), (1, 256 * 128), (2, 0), (3, -256), (7, -65_536)]


def test_scores_beyond_double_precision_are_exact_and_long_overflow_raises(spark):
    candidates = make_vectors_df(
        spark, [(n, [2**60 + n, -n % 7]) for n in range(50)] + [(50, [1, 1])]
    )
    actual = top_k_inner_products(
        make_vectors_df(spark, [(0, [3, 1]), (1, [-8, 0])]), candidates, 2
    )
    assert rows(actual) == [
        (0, 1, 49, 3 * 2**60 + 147),
        (0, 2, 48, 3 * 2**60 + 145),
        (1, 1, 50, -8),
        (1, 2, 0, -(2**63)),
    ]
    with pytest.raises(SparkRuntimeException, match="query 1 exceeds a long"):
        top_k_inner_products(make_vectors_df(spark, [(1, [-9, 0])]), candidates, 2)


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert rows(top_k_inner_products(non_empty_df, empty_df, 3)) == []
    assert rows(top_k_inner_products(empty_df, non_empty_df, 3)) == []
