"""Test product quantisation against a brute-force nearest-centroid search."""

import math
from collections import Counter
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm import vector_codes
from visitlens.llm.vector_codes import CellCache, embedding_codes, train_codebooks

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_codes(records: list[tuple], dtype: type = np.int64) -> list[tuple]:
    records = sorted(records, key=lambda row: (row[0] is None, row[:2]))
    vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in records], dtype
    )
    codes, errors, components = [""] * len(records), 0, []
    for subvectors in np.split(vectors, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments, _ = brute_force_nearest(subvectors, centroids)
            for cluster_id in set(assignments):
                members = subvectors[assignments == cluster_id]
                centroids[cluster_id] = members.sum(axis=0) // len(members)
        assignments, distances = brute_force_nearest(subvectors, centroids)
        codes, errors = [
            f"{code}{n:02x}" for code, n in zip(codes, assignments)
        ], errors + distances
        components += centroids.ravel().tolist()
    digest = sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(records, errors):
        error_by_label[label] += error
    return [
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(records, codes, errors)
    ]


@pytest.mark.parametrize("cell_width", [None, 1, 3, 1000])
@pytest.mark.parametrize(("width", "spread"), [(1, 4), (2, 6), (3, 100), (16, 2**26)])
def test_grid_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    width, spread, cell_width
):
    samples = np.random.default_rng(0).integers(-spread, spread, (2000, width))
    centroids, points = np.split(samples, [70])
    with mock.patch.object(vector_codes, "REMEMBERED_CELLS", 600):
        actual = CellCache(centroids, cell_width).nearest(points)
    assert np.array_equal(actual, brute_force_nearest(points, centroids))


@pytest.mark.parametrize("cell_width", [1, 7, 60])
def test_cell_candidates_are_exactly_the_undominated_centroids(cell_width):
    centroids, points = np.split(
        np.random.default_rng(0).integers(-200, 200, (500, 5)), [100]
    )
    lower = (points // cell_width * cell_width)[:, None]
    upper = lower + cell_width - 1
    min_distances = ((centroids.clip(lower, upper) - centroids) ** 2).sum(axis=2)
    max_distances = np.maximum((lower - centroids) ** 2, (upper - centroids) ** 2).sum(
        axis=2
    )
    undominated = min_distances <= max_distances.min(axis=1, keepdims=True)
    assert np.array_equal(
        CellCache(centroids, cell_width).candidates(points), undominated
    )


def test_cells_prune_most_centroids_and_are_cached():
    centroids, points = np.split(
        np.random.default_rng(0).integers(-500, 500, (3000, 2)), [256]
    )
    cache = CellCache(centroids)
    assert cache.candidates(points).sum(axis=1).mean() < 3
    with mock.patch.object(CellCache, "_undominated_in", side_effect=AssertionError):
        assert np.array_equal(
            cache.nearest(points), brute_force_nearest(points, centroids)
        )


def test_sample_embeddings_match_brute_force(spark, large_dir):
    records = read_non_null_rows(
        large_dir, "embeddings", "vec_id", "embedding", "label"
    )
    assert_rows(embedding_codes(spark, large_dir), brute_force_codes(records))


@pytest.mark.parametrize("size", [0, 5, 400])
def test_edge_case_rows_match_brute_force(spark, rng, tmp_path, size):
    def make_vector() -> list[float]:
        return (
            [-0.25] * 8
            if rng.random() < 0.3
            else [rng.randint(-9, 9) / 2048 for _ in range(8)]
        )

    valid_rows = [
        (n, make_vector(), rng.choice([None, 0, 1]))
        for n in rng.sample(range(-999, 999), size)
    ]
    valid_rows += valid_rows[:2] + [(None, make_vector(), 2) for _ in valid_rows[:1]]
    invalid_vectors = [None, [0.5, None], [math.nan] * 8, [-math.inf] * 9]
    embeddings_df = spark.createDataFrame(
        valid_rows + [(-1000, v, 0) for v in invalid_vectors], EMBEDDING_SCHEMA
    )
    conflicting_df = embeddings_df.selectExpr(
        "*", "1 vector", "2 code", "3 error", "4 group", "5 total"
    )
    conflicting_df.coalesce(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        embedding_codes(spark, str(tmp_path)),
        brute_force_codes(valid_rows) if size else [],
    )


def test_reported_error_matches_reconstruction_error_with_zero_padding(spark, rng):
    records = [(n, rng.choices(range(-50, 50), k=rng.randrange(6))) for n in range(200)]
    vectors_df = spark.createDataFrame(
        records, "vec_id long, vector array<long>"
    ).coalesce(2)
    codebooks = train_codebooks(
        with_conflicting_columns(vectors_df), parts=2, entries=9, iterations=1
    )
    assert codebooks.entries.shape == (2, 9, 3)
    actual = rows(
        codebooks.decode(codebooks.encode(vectors_df)).select(
            "vector", "decoded", "error"
        )
    )
    assert len(actual) == len(records)
    for vector, decoded, error in actual:
        assert sum((a - b) ** 2 for a, b in zip(vector + [0] * 6, decoded)) == error
    assert rows(codebooks.decode(spark.sql("select cast(null as binary) code"))) == [
        (None, None)
    ]


@pytest.mark.parametrize("far", [2**29, 2**31, 10**30])
@pytest.mark.parametrize("share", [0.02, 1])
def test_distances_are_exact_for_points_and_centroids_outside_grid(far, share):
    rng = np.random.default_rng(0)
    outliers = rng.choice([-1, 0, 1], (900, 3), p=[share / 2, 1 - share, share / 2])
    samples = rng.integers(-99, 99, outliers.shape) + far * outliers.astype(object)
    centroids, points = np.split(samples, [200])
    cache = CellCache(centroids)
    assert np.array_equal(cache.nearest(points), brute_force_nearest(points, centroids))
    assert share == 1 or np.median(cache.candidates(points).sum(axis=1)) < 5


def test_embeddings_with_huge_components_match_brute_force(spark, rng, tmp_path):
    records = [
        (n, [rng.randint(-99, 99) / 64 for _ in range(8)], n % 3) for n in range(300)
    ]
    outliers = {
        3: 2.0**57,
        4: -(2.0**127),
        280: 2.0**17,
        290: 2.0**57,
        291: -(2.0**127),
    }
    for row_index, component in outliers.items():
        records[row_index][1][2] = component
    embeddings_df = spark.createDataFrame(records, EMBEDDING_SCHEMA)
    embeddings_df.coalesce(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        embedding_codes(spark, str(tmp_path)), brute_force_codes(records, object)
    )


def test_rejects_fractional_components_and_errors_that_overflow_long(spark):
    schema = "vec_id long, vector array<double>"
    with pytest.raises(ValueError, match="whole components"):
        train_codebooks(spark.createDataFrame([(1, [0.5])], schema))
    distant_vectors_df = spark.createDataFrame([(1, [0.0]), (2, [1e30])], schema)
    codebooks = train_codebooks(distant_vectors_df, parts=1, entries=1, iterations=1)
    with pytest.raises(PythonException, match="exceeds a long"):
        rows(codebooks.encode(distant_vectors_df))
