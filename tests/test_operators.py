"""Test generic operators against brute-force results on data with nulls, ties and duplicates."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, lit, variance, when

from tests.support import assert_rows, local, exact_page_rank, rows, settings, utc
from visitlens.operators.graphs import connected_components, page_rank
from visitlens.operators.itemsets import find_frequent_itemsets, count_pairs
from visitlens.operators.joins import salted_semi_join, semi_join, flag_matching
from visitlens.operators.raking import rake
from visitlens.operators.ranking import take_ordered, with_count_rank
from visitlens.operators.sampling import poisson_draw, stratified_sample
from visitlens.operators.skew import hot_keys
from visitlens.operators.timelines import as_of_join, consecutive_pairs
from visitlens.operators.updates import update, update_matching, upsert

HOT_KEY_CASES = [None, [1], [None], [1, 2, 3, None]]
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def flagged(spark):
    return spark.createDataFrame(
        [(5, "x"), (5, "x"), (6, "y"), (7, None)], "flag int, key string"
    )


@pytest.fixture
def listed(spark):
    return spark.createDataFrame([("x",), ("x",), (None,), ("z",)], "key string")


def test_joins_do_not_duplicate_rows_or_match_null_keys(flagged, listed):
    assert rows(semi_join(flagged, listed, "key")) == [(5, "x"), (5, "x")]
    assert rows(salted_semi_join(flagged, listed, "key")) == [(5, "x"), (5, "x")]
    result = flag_matching(flagged, listed, "key", "found")
    assert [row[-1] for row in rows(result)] == [True, True, False, False]


def test_update_changes_only_rows_where_the_condition_is_true(flagged):
    fully_updated = update(flagged, "flag", lit(0).cast("long"))
    assert fully_updated.dtypes == flagged.dtypes
    assert [row[0] for row in rows(fully_updated)] == [0, 0, 0, 0]
    partially_updated = update(
        flagged, "flag", col("flag") * 10, where=col("key") != "x"
    )
    assert rows(partially_updated) == [(5, "x"), (5, "x"), (7, None), (60, "y")]


def test_update_by_join_matches_update_by_subquery(flagged, listed):
    expected = [(1, "x"), (1, "x"), (6, "y"), (7, None)]
    assert rows(update_matching(flagged, "flag", lit(1), listed, "key")) == expected
    assert (
        rows(update(flagged, "flag", lit(1), where=col("key").isin(listed))) == expected
    )


def test_upsert_uses_null_safe_key_matching(spark, flagged):
    changes = spark.createDataFrame([(8, None), (9, "z")], flagged.schema)
    assert [row[0] for row in rows(upsert(flagged, changes, ["key"]))] == [
        5,
        5,
        6,
        8,
        9,
    ]


def test_count_rank_gives_ties_the_same_rank_and_leaves_gaps(spark, rng):
    counts = [(name, rng.randrange(12)) for name in range(60)]
    ranked = with_count_rank(
        spark.createDataFrame(counts, "name int, n long"), "n", "place"
    )
    assert rows(ranked) == [
        (*row, 1 + sum(n > row[1] for _, n in counts)) for row in counts
    ]


def test_take_ordered_is_independent_of_partitioning(flagged):
    assert rows(take_ordered(flagged.repartition(3), 3)) == [
        (5, "x"),
        (5, "x"),
        (6, "y"),
    ]


def test_hot_keys_detects_skewed_keys_including_null(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 500)
    assert set(hot_keys(spark.range(90_000).select(key.alias("key")), "key")) == {
        -1,
        None,
    }


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_consecutive_pairs_follow_event_order_regardless_of_hot_keys(spark, rng, hot):
    times = [
        None,
        *(local("2019-03-10T01:58") + timedelta(seconds=n * n) for n in range(25)),
    ]
    events = [
        (rng.choice([1, 2, 3, None]), rng.choice(times), rng.choice(["a", "b", None]))
        for _ in range(200)
    ]
    df = spark.createDataFrame(events, "key int, time timestamp_ntz, value string")
    result = consecutive_pairs(df, key="key", time="time", values=["value"], hot=hot)
    sorted_events = sorted({event for event in events if None not in event})
    assert rows(result.select("source.*", "target.*")) == sorted(
        (*prev[1:], *curr[1:])
        for prev, curr in pairwise(sorted_events)
        if prev[0] == curr[0]
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_as_of_join_finds_latest_record_regardless_of_hot_keys(spark, rng, hot):
    times = [None, *(utc("2019-11-01") + timedelta(hours=8 * n) for n in range(25))]
    events = [(rng.choice([1, 2, 3, None]), rng.choice(times)) for _ in range(200)]
    records = [
        (rng.choice([1, 2, None]), rng.choice(times[::4]), rng.choice(["a", "b", None]))
        for _ in range(30)
    ]

    def get_latest_record(key, time):
        earlier = [
            (ts, v or "")
            for k, ts, v in records
            if key and k == key and ts and ts <= time
        ]
        return max(earlier, default=(None, ""))

    joined = as_of_join(
        spark.createDataFrame(events, "key int, time timestamp"),
        spark.createDataFrame(records, "key int, since timestamp, value string"),
        key="key",
        event_time="time",
        record_time="since",
        values=["value"],
        name="record",
        hot=hot,
    )
    actual = Counter()
    for *event, since, value, count in rows(
        joined.select("key", "time", "record.*", "copies")
    ):
        actual[*event, since, value or ""] += count
    assert actual == Counter(
        (key, time, *(get_latest_record(key, time) if time else (None, "")))
        for key, time in events
    )


@pytest.mark.parametrize("edges_per_task", [1000, 10], ids=["one pass", "many passes"])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, rng, edges_per_task
):
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 123)
    chain = nodes[:80]
    star = nodes[80:120]
    cycle = nodes[120:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
    ]
    edges += [(1, 1), (2, None), edges[0], edges[1][::-1]]
    df = spark.createDataFrame(edges, "source long, target long")
    assert rows(connected_components(df, edges_per_task)) == sorted(
        (node, min(group), len(group))
        for group in (chain, star, cycle)
        for node in group
    )


def test_page_rank_handles_dangling_nodes_and_closed_cycles(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "d", 1), ("d", "b", 9), ("e", "a", 2)]
    df = spark.createDataFrame(edges, "source string, target string, weight long")
    assert dict(rows(page_rank(df, damping=0.6))) == pytest.approx(
        exact_page_rank(edges, damping=0.6), rel=1e-4
    )


def count_itemsets(baskets: list[list[str]]) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )


@pytest.fixture
def baskets(rng) -> list[list[str]]:
    # The last two names sort differently by code point and by UTF-16 code unit.
    names = ["", "A", "a", "a ", "Ａ", "\U0001f354"]
    return [rng.sample(names, rng.randrange(6)) for _ in range(300)]


@pytest.mark.parametrize(
    "batches", [{}, SMALL_ARROW_BATCH_CONF], ids=["one chunk", "many chunks"]
)
def test_pair_counts_are_exact(spark, baskets, batches):
    df = spark.createDataFrame([(items,) for items in baskets], "items array<string>")
    pairs = [
        (list(items), n)
        for items, n in count_itemsets(baskets).items()
        if len(items) == 2
    ]
    with settings(spark, batches):
        assert_rows(count_pairs(df.coalesce(2)), pairs)


def test_count_pairs_handles_high_item_cardinality(spark):
    item = col("id") % 20_000
    baskets = spark.range(0, 60_000, numPartitions=1).select(
        array(item + 1, item).alias("items")
    )
    assert_rows(count_pairs(baskets), [([item, item + 1], 3) for item in range(20_000)])


@pytest.mark.parametrize("items_per_broadcast", [10_000, 8])
def test_frequent_itemsets_are_exact_in_one_or_multiple_passes(
    spark, baskets, items_per_broadcast
):
    df = spark.createDataFrame([(items,) for items in baskets], "items array<string>")
    expected = [
        (list(items), n) for items, n in count_itemsets(baskets).items() if n >= 20
    ]
    assert max(len(items) for items, _ in expected) == 4
    assert_rows(
        find_frequent_itemsets(df.coalesce(2).checkpoint(), 20, items_per_broadcast),
        expected,
    )


def test_stratified_sample_is_uniform_with_exact_stratum_sizes(spark):
    df = spark.range(60_001).withColumn("stratum", when(col("id") % 3 > 0, "big"))
    sample = stratified_sample(
        df, key="id", stratum="stratum", one_in=10, seed=3
    ).collect()
    assert Counter(row.stratum for row in sample) == {"big": 4000, None: 2001}
    assert sum(row.sample_weight for row in sample) == pytest.approx(60_001)
    decile_counts = np.bincount([row.id * 10 // 60_001 for row in sample])
    assert np.abs(decile_counts - 600).max() < 100


def test_poisson_draws_have_mean_and_variance_one(spark):
    draws = spark.range(200_000).select(poisson_draw("id").alias("draw"))
    assert tuple(draws.agg(avg("draw"), variance("draw")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )


def test_raking_matches_both_marginal_totals(spark):
    cells = [("f", 20, 10, 20), ("f", 60, 30, 30), ("m", 20, 5, 40), ("m", 60, 5, 10)]
    df = spark.createDataFrame(cells, "sex string, age int, asked long, people long")
    weights = rake(
        df, traits=["sex", "age"], sampled="asked", population="people", sweeps=12
    )
    weighted_counts = np.array(
        [row[-1] * cell[2] for row, cell in zip(rows(weights), cells)]
    )
    assert weighted_counts.reshape(2, 2).sum(axis=1) == pytest.approx([50, 50])
    assert weighted_counts.reshape(2, 2).sum(axis=0) == pytest.approx([60, 40])
