"""Test models for accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    append_rows,
    assert_rows,
    read_non_null_rows,
    day,
    input_rows,
    offer,
    rows,
    stop,
    visit,
)
from visitlens.models.completion import survey_completion_model
from visitlens.models.forecast import brand_weekly_forecast
from visitlens.models.recommendations import (
    brand_recommendations,
    brand_weights,
    recommend,
)
from visitlens.models.rejection import visit_rejection_model
from visitlens.models.segments import visitor_segments


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_completion_model_predicts_holdout_month(spark, data_dir):
    scored = survey_completion_model(spark, data_dir).toArrow()
    distinct_surveys = {
        tuple(row.values()): row for row in input_rows(data_dir, "surveys")
    }.values()
    assert rows(scored.drop("probability")) == sorted(
        (row["survey_id"], int(row["completed_timestamp_utc"] is not None))
        for row in distinct_surveys
        if row["shard_month"] == day("2019-11-01")
    )
    scored_pdf = scored.to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert roc_auc(scored_pdf.completed, scored_pdf.probability) >= 0.68
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.completed.mean(), abs=0.05
    )


def test_completion_model_has_no_target_leakage(spark, small_dir, tables):
    surveys = input_rows(small_dir, "surveys")
    null_outcomes = {
        f"{outcome}_timestamp_utc": None
        for outcome in ("viewed", "completed", "terminated")
    }
    masked_surveys = [
        row | null_outcomes if row["shard_month"] >= day("2019-11-01") else row
        for row in surveys
    ]
    baseline_df = survey_completion_model(spark, tables(surveys=surveys)).drop(
        "completed"
    )
    masked_df = survey_completion_model(spark, tables(surveys=masked_surveys)).drop(
        "completed"
    )
    assert_rows(baseline_df, rows(masked_df))


def test_saved_completion_model_scores_edge_case_offers_without_retraining(
    spark, tables, out_dir
):
    history = [
        offer(1, "2019-10-01", "completed", loi=2),
        offer(2, "2019-10-01", loi=15),
    ]
    data_dir = tables(surveys=[*history, offer(1, "2019-11-01", survey_id=1)])
    [original_row] = rows(survey_completion_model(spark, data_dir, out_dir=out_dir))

    conflicting_history = [offer(1, "2019-10-02") for _ in range(20)]
    edge_cases = [
        offer(None, "2019-11-02", loi=None, app_id=None),
        offer(9, "2019-11-02", loi=-(2**31)),
    ]
    append_rows(data_dir, "surveys", conflicting_history + edge_cases)
    rescored_row, *new_rows = rows(
        survey_completion_model(spark, data_dir, out_dir=out_dir)
    )

    assert rescored_row == original_row
    assert [0 <= probability <= 1 for _, _, probability in new_rows] == [True, True]


def test_rejection_model_predicts_holdout_months(spark, data_dir):
    scored = visit_rejection_model(spark, data_dir).toArrow()
    assert rows(scored.drop("probability")) == sorted(
        (visit_id, label)
        for label, table in enumerate(["raw_visits", "filtered_visits"])
        for visit_id, month in read_non_null_rows(
            data_dir, table, "visit_id", "shard_month"
        )
        if month >= day("2019-10-01")
    )
    scored_pdf = scored.to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert roc_auc(scored_pdf.rejected, scored_pdf.probability) >= 0.85
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.rejected.mean(), abs=0.02
    )


def test_rejection_model_scores_identical_stops_equally_and_is_persisted(
    spark, tables, out_dir
):
    def make_stops(month: str, *dwell_times: int | None, **overrides) -> list[dict]:
        return [
            stop(1, "A", f"{month}-01T12:00", dwell_seconds=d, **overrides)
            for d in dwell_times
        ]

    data_dir = tables(
        raw_visits=make_stops("2019-09", 600, 900)
        + make_stops("2019-10", 20, visit_id=1),
        filtered_visits=make_stops("2019-09", 20, 30)
        + make_stops("2019-10", 20, visit_id=2),
    )
    assert rows(visit_rejection_model(spark, data_dir, out_dir=out_dir)) == [
        (1, 0, 1),
        (2, 1, 1),
    ]

    edge_cases = make_stops("2019-10", None, -1, 2**31 - 1, arrival_local=None)
    append_rows(data_dir, "raw_visits", make_stops("2019-09", 20, 20, 20) + edge_cases)
    scored = rows(visit_rejection_model(spark, data_dir, out_dir=out_dir))
    assert scored[:2] == [(1, 0, 1), (2, 1, 1)]
    assert [0 <= probability <= 1 for _, _, probability in scored[2:]] == [True] * 3


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    market_by_brand = dict(
        sorted(read_non_null_rows(data_dir, "brands", "brand", "market"), reverse=True)
    )
    visits = read_non_null_rows(data_dir, "visits", "user_id", "brand")
    counts = Counter(
        (user, market_by_brand[brand])
        for user, brand in visits
        if brand in market_by_brand
    )
    matrix = pd.Series(counts).unstack(fill_value=0)
    matrix = matrix[matrix.sum(axis=1) >= 10]
    profiles = matrix.div(matrix.sum(axis=1), axis=0)

    result = (
        visitor_segments(spark, data_dir).toPandas().set_index("user_id").sort_index()
    )

    assert list(result.visits.items()) == list(matrix.sum(axis=1).items())
    assert set(result.segment) <= set(range(6))
    centroids = profiles.groupby(result.segment).mean()
    assigned_sq_dist = ((profiles - centroids.loc[result.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert result.squared_distance.to_numpy() == pytest.approx(
        assigned_sq_dist.to_numpy()
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_users_than_segments(spark, tables):
    data_dir = tables(
        visits=[visit(1, "A", "2019-01-01")] * 10 + [visit(2, "A", "2019-01-01")] * 9,
        brands=[{"brand": "A", "market": "LSR"}, {"brand": "B", "market": "lsr"}],
    )
    assert rows(visitor_segments(spark, data_dir)) == [(1, 10, 0, 0.0)]


def test_recommendations_beat_popularity_baseline_on_holdout_visits(spark, data_dir):
    train_brands = defaultdict(set)
    holdout_brands = defaultdict(set)
    known_brands = {
        brand for (brand,) in read_non_null_rows(data_dir, "brands", "brand")
    }
    for user, brand, date in read_non_null_rows(
        data_dir, "visits", "user_id", "brand", "visit_date"
    ):
        if brand in known_brands:
            (train_brands if date < day("2019-10-01") else holdout_brands)[user].add(
                brand
            )
    visitor_counts = Counter(
        brand for brands in train_brands.values() for brand in brands
    )
    popular_brands = sorted(
        visitor_counts, key=lambda brand: (-visitor_counts[brand], brand)
    )

    recommendations = defaultdict(list)
    for user, *recommendation in rows(brand_recommendations(spark, data_dir)):
        recommendations[user].append(recommendation)

    assert recommendations.keys() == train_brands.keys()
    hits = baseline_hits = 0
    for user, visited in train_brands.items():
        ranks, brands, scores = zip(*recommendations[user])
        unvisited = [brand for brand in popular_brands if brand not in visited]
        assert ranks == tuple(range(1, 11))
        assert len(set(brands) & set(unvisited)) == 10
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(holdout_brands[user] & set(brands))
        baseline_hits += len(holdout_brands[user] & set(unvisited[:10]))
    assert hits > baseline_hits


def make_histories_df(spark, histories: list[list[str]]):
    return spark.createDataFrame(
        list(enumerate(histories)), "user_id long, items array<string>"
    )


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    histories_df = make_histories_df(
        spark, [list("ABCDE"), list("ABCD"), list("ABC"), ["Z"]]
    )
    result = recommend(
        histories_df, brand_weights(histories_df), choices=2, weights_per_pass=4
    )
    assert rows(result.drop("score")) == [
        (0, 1, "Z"),
        (1, 1, "E"),
        (1, 2, "Z"),
        (2, 1, "D"),
        (2, 2, "E"),
        (3, 1, "A"),
        (3, 2, "B"),
    ]


def test_recommendations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("visitlens.models.recommendations._VOTES_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    histories = [{f"b{n % 90}" for n in rng.zipf(1.2, user % 4)} for user in range(150)]
    histories_df = make_histories_df(spark, [sorted(brands) for brands in histories])
    weights_df = brand_weights(histories_df)
    expected = []
    weight_rows = rows(weights_df)
    for user, visited in enumerate(histories):
        scores = Counter()
        for source, brand, weight in weight_rows:
            if brand not in visited and source in visited | {None}:
                scores[brand] += weight
        top_brands = sorted(scores, key=lambda brand: (-scores[brand], brand))[:10]
        expected += [
            (user, rank, brand, scores[brand])
            for rank, brand in enumerate(top_brands, start=1)
        ]
    assert rows(recommend(histories_df, weights_df)) == expected


def test_finds_long_tail_brand_pair_regardless_of_pass_count(spark):
    common_histories = [
        [f"brand {n % 2500}", f"brand {(n + 1) % 2500}"] for n in range(10_000)
    ]
    histories_df = make_histories_df(
        spark, [["niche 1"], *[["niche 1", "niche 2"]] * 3, *common_histories]
    )
    weights_df = brand_weights(histories_df)
    single_pass_rows = rows(recommend(histories_df, weights_df))
    assert (
        single_pass_rows[0][:3] == (0, 1, "niche 2")
        and len(single_pass_rows) == 10 * 10_004
    )
    assert (
        rows(recommend(histories_df, weights_df, weights_per_pass=3000))
        == single_pass_rows
    )


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, data_dir):
    top_brands = {
        brand for (brand,) in read_non_null_rows(data_dir, "top_brand_list", "brand")
    }
    counts = Counter(
        (brand, date - timedelta(days=date.weekday()))
        for brand, date in read_non_null_rows(
            data_dir, "visits_history", "brand", "visit_date"
        )
        if brand in top_brands
    )
    weeks = [day("2019-11-04") + timedelta(weeks=offset) for offset in range(-4, 4)]
    brands = sorted({brand for brand, week in counts if week < weeks[4]})

    result = rows(brand_weekly_forecast(spark, data_dir))

    assert [row[:3] for row in result] == [
        (b, w, counts[b, w]) for b in brands for w in weeks[4:]
    ]
    recent_mean = {
        brand: np.mean([counts[brand, week] for week in weeks[:4]]) for brand in brands
    }
    error = sum(abs(forecast - actual) for _, _, actual, forecast in result)
    assert error <= 1.1 * sum(
        abs(recent_mean[brand] - actual) for brand, _, actual, _ in result
    )


def test_forecast_extends_constant_series_and_ignores_future_data(spark, tables):
    mondays = [day("2019-11-04") - timedelta(weeks=lag) for lag in range(1, 21)]
    history = [visit(1, brand, str(monday)) for monday in mondays for brand in "AAB"]
    future = [visit(1, brand, "2019-11-10") for brand in "A" * 50 + "C"]
    data_dir = tables(
        visits_history=history + future,
        top_brand_list=[{"brand": brand} for brand in "AABC"],
    )
    assert_rows(
        brand_weekly_forecast(spark, data_dir, weeks=1),
        [("A", day("2019-11-04"), 50, 2.0), ("B", day("2019-11-04"), 0, 1.0)],
    )
    with pytest.raises(ValueError, match="Monday"):
        brand_weekly_forecast(spark, data_dir, first_week=day("2019-11-05"))
