"""Test ordinal regression against known parameters, a Python reference and held-out labels.

The insults in these tests are made-up words.
"""

import math
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.fitting import SparseRows
from visitlens.llm.ordinal import Ordinal
from visitlens.llm.toxicity import grade_by_density, toxicity_severity, train_severity


def make_severity_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, severity int")


def plain_features(text: str) -> Counter:
    words = tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    features = Counter()
    for word in words:
        for prefix_len in (0, 4, 6):
            if len(word) >= prefix_len:
                column = (
                    xxh3_64_intdigest(word[: prefix_len or None].encode()) + prefix_len
                ) % 2**24
                features[column] += 1 / (1 + len(words) / 200)
    return features


def reference_latent_score(model: Ordinal, features: Counter) -> float:
    return sum(
        weight * features[column]
        for column, weight in zip(model.columns, model.weights)
    )


def exceedance_probabilities(model: Ordinal, features: Counter) -> list[float]:
    latent = reference_latent_score(model, features)
    return [1 / (1 + math.exp(threshold - latent)) for threshold in model.thresholds]


def assert_optimal(model: Ordinal, examples: list[Counter], grades: list[int]) -> None:
    """Assert that changing any weight (even a zero) or threshold cannot improve the penalised likelihood."""
    weight_grads = Counter()
    threshold_grads = Counter()
    for features, grade in zip(examples, grades):
        p_at_least, p_above = [1, *exceedance_probabilities(model, features), 0][
            grade : grade + 2
        ]
        threshold_grads[grade - 1] -= (
            p_at_least * (1 - p_at_least) / (p_at_least - p_above)
        )
        threshold_grads[grade] += p_above * (1 - p_above) / (p_at_least - p_above)
        for column, value in features.items():
            weight_grads[column] += (1 - p_at_least - p_above) * value
    for column, weight in zip(model.columns, model.weights):
        assert weight_grads.pop(column) == pytest.approx(0.2 + 0.02 * weight, abs=0.01)
    assert (
        max(weight_grads.values()) < 0.21
        and max(map(abs, threshold_grads.values())) < 0.01
    )


def test_sample_severities_match_optimal_model_over_all_features(spark, sample_dir):
    texts = dict(read_non_null_rows(sample_dir, "documents", "doc_id", "text"))
    label_rows = sorted(read_non_null_rows(sample_dir, "labels", "toxic", "doc_id"))
    label_by_text = {texts[doc_id]: label for label, doc_id in label_rows}
    examples = list(map(plain_features, label_by_text))
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    binary_model, graded_model = (
        train_severity(docs_df, labels_df, derived_levels=n).regression for n in (0, 3)
    )

    assert_optimal(binary_model, examples, list(label_by_text.values()))
    density = np.array(
        [reference_latent_score(binary_model, features) for features in examples]
    )
    assert_optimal(
        graded_model,
        examples,
        grade_by_density(np.array([*label_by_text.values()]) > 0, density, 3),
    )
    expected = [
        (
            doc_id,
            sum(probs),
            sum(prob >= 0.5 for prob in probs),
            probs[0],
            probs[0] >= 0.5,
        )
        for doc_id, text in texts.items()
        for probs in [exceedance_probabilities(graded_model, plain_features(text))]
    ]
    assert_rows(toxicity_severity(spark, sample_dir), expected)
    flagged_ids = {doc_id for doc_id, *_, is_toxic in expected if is_toxic}
    assert sum(label and doc_id not in flagged_ids for label, doc_id in label_rows) <= 2


def test_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30_000, 3))
    latent = features @ [1.5, 0.7, 0] + rng.logistic(size=30_000)
    grades = np.array([0, 1, 2, 5])[np.searchsorted([-1, 0.2, 2], latent)]
    feature_rows = SparseRows.from_dense(features)
    model = Ordinal.of_shares(grades).refitted(
        feature_rows, grades, np.arange(3), lasso=0, ridge=0.02
    )
    assert list(model.grades) == [0, 1, 2, 5]
    assert model.latent(SparseRows.from_dense(np.eye(3))) == pytest.approx(
        [1.5, 0.7, 0], abs=0.05
    )
    assert model.thresholds == pytest.approx([-1, 0.2, 2], abs=0.05)


def test_holdout_recall_is_high_and_false_positive_rate_is_low(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_severity(docs_df, labels_df.where("doc_id % 5 > 0"), derived_levels=3)
    assert list(model.regression.grades) == [0, 1, 2, 3]
    holdout_df = labels_df.where("doc_id % 5 = 0").withColumnRenamed("toxic", "truth")
    flag_rates = (
        model.score(docs_df.join(holdout_df, "doc_id"))
        .toPandas()
        .groupby("truth")
        .toxic.mean()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] < 0.01


def test_learns_graded_severity_and_scores_edge_case_rows(spark, rng):
    insults = ["", "grumpkin", "snarfle", "vexwort"]  # Ordered by increasing severity
    records = [
        (n, f"{random_text(rng, 40)} {insults[n % 4]}!") for n in range(400)
    ] + make_edge_case_docs(rng)
    label_rows = [(n, n % 4) for n in range(300)] + [
        (None, 3),
        (300, None),
        (-1, 0),
        (-7, 0),
        (-7, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    model = train_severity(docs_df, make_severity_df(spark, label_rows), "severity")
    scored = rows(
        model.score(docs_df).select("doc_id", "expected_severity", "grade", "toxic")
    )
    assert len(scored) == len(records)
    for doc_id, severity, grade, toxic in scored:
        true_grade = doc_id % 4 if doc_id in range(400) else 0
        assert (severity, grade, toxic) == (
            pytest.approx(true_grade, abs=0.1),
            true_grade,
            true_grade > 0,
        )

    long_text = random_text(rng, 100_000)
    long_docs_df = documents(spark, [(0, long_text), (1, long_text + " vexwort" * 500)])
    assert rows(model.score(long_docs_df).select("doc_id", "grade")) == [(0, 0), (1, 3)]


def test_duplicate_toxic_documents_do_not_bias_word_weights(spark):
    records = [
        (n, "lantern harbour" if n < 100 else f"lantern harbour {n}")
        for n in range(300)
    ]
    labels_df = make_severity_df(spark, [(n, int(n < 100)) for n in range(300)])
    model = train_severity(documents(spark, records), labels_df, "severity").regression
    assert len(model.columns) == 0 and model.thresholds == pytest.approx(
        [math.log(200)]
    )


def test_tied_densities_share_their_lowest_grade():
    is_toxic = np.array([False] + [True] * 6)
    tied_densities = np.array([9, 1, 1, 1, 2, 3, 4])
    assert list(grade_by_density(is_toxic, np.arange(7), 3)) == [0, 1, 1, 2, 2, 3, 3]
    assert list(grade_by_density(is_toxic, tied_densities, 3)) == [0, 1, 1, 1, 2, 3, 3]
    assert list(grade_by_density(is_toxic, np.ones(7), 3)) == [0, 1, 1, 1, 1, 1, 1]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_severity(
        empty_df, make_severity_df(spark, []), "severity", derived_levels=3
    )
    assert rows(model.score(empty_df)) == []
    assert rows(model.score(documents(spark, [(1, "word")])))[0][-4:] == (
        0,
        0,
        0,
        False,
    )
