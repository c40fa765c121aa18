"""Test the co-trained quality classifier on held-out labels and synthetic pages."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import plain_quality
from tests.llm.support import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_non_null_rows, rows
from visitlens.llm import fitting, quality
from visitlens.llm.corpus import read_corpus_table
from visitlens.llm.fitting import Logistic, SparseRows, sample_labels, sigmoid
from visitlens.llm.quality import classify, cotrain, quality_scores


def make_labels_df(spark, data):
    return spark.createDataFrame(data, "doc_id long, quality int")


def test_predicts_held_out_labels_with_calibrated_views(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = cotrain(docs, labels.where("doc_id % 2 = 0"))
    assert min(model.pseudo_labels.values()) > 400

    scored = model.score(docs.join(labels.where("doc_id % 2 = 1"), "doc_id")).toPandas()
    keep_rates = scored.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
    for score_col in ("quality_score", "content_score", "metadata_score"):
        assert scored[score_col].mean() == pytest.approx(
            scored.quality.mean(), abs=0.02
        )
        assert (
            (scored[score_col] - scored.quality) ** 2
        ).mean() < scored.quality.var() / 2


def test_quality_scores_match_python_reference(spark, small_dir, monkeypatch):
    monkeypatch.setattr(fitting, "LOGISTIC_TOLERANCE", 1e-14)
    docs = read_non_null_rows(small_dir, "documents", "doc_id", "text")
    docs_df = read_corpus_table(spark, small_dir, "documents")
    tags = docs_df.selectExpr(
        "doc_id", "array(xxhash64('source', source), xxhash64('lang', lang))"
    )
    sort_keys = quality._extract_features(docs_df, ["source", "lang"]).select(
        "doc_id", "example"
    )
    labels = dict(read_non_null_rows(small_dir, "labels", "doc_id", "quality"))
    expected = plain_quality.scores(
        docs, dict(rows(tags)), labels, dict(rows(sort_keys))
    )
    actual = rows(quality_scores(spark, small_dir))
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), abs=1e-3)


@pytest.mark.parametrize(("bad_labels", "least_ranked_right"), [(1, 0.6), (4, 0.8)])
def test_learns_from_highly_imbalanced_labels(
    spark, sample_dir, bad_labels, least_ranked_right
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    minority_labels = labels.where("quality = 0").orderBy("doc_id").limit(bad_labels)
    train_labels = labels.where("quality = 1 and doc_id % 2 = 0").union(minority_labels)
    scored = (
        classify(docs, train_labels)
        .join(labels.subtract(train_labels), "doc_id")
        .toPandas()
    )
    bad_scores, good_scores = (
        scored.quality_score[scored.quality == label].to_numpy() for label in (0, 1)
    )
    assert np.mean(bad_scores[:, None] < good_scores) > least_ranked_right
    assert np.mean(good_scores >= 0.5) > 0.98
    assert (
        bad_scores.min() < 0.5 or bad_labels == 1
    )  # One bad label in 170 implies a very low prior


def test_cotraining_generalizes_each_view_to_unlabeled_data(spark, rng):
    # Synthetic pages with the same structure. Only the first two kinds are labeled: the third has
    # unseen words from a known source, and the fourth has known words from an unseen source.
    kinds = [("good", "news"), ("spam", "farm"), ("scam", "farm"), ("spam", "mill")]
    topics = {
        topic: [random_text(rng, 9).replace(" ", "")[:6] for _ in range(30)]
        for topic, _ in kinds
    }
    pages = [kinds[n % 2] for n in range(200)] + [kinds[0], *kinds[2:], kinds[0]] * 100
    docs = documents(
        spark,
        [
            (n, " ".join(rng.sample(topics[t], 20)), source)
            for n, (t, source) in enumerate(pages)
        ],
    )
    labels = make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])

    def score_unlabeled_pages(exchanges: int) -> np.ndarray:
        model = cotrain(docs, labels, exchanges=exchanges, confidence=0.8)
        scored = model.score(docs).toPandas().sort_values("doc_id")
        return np.array(
            [scored.content_score[201::4].mean(), scored.metadata_score[202::4].mean()]
        )

    baseline_scores = score_unlabeled_pages(0)
    cotrained_scores = score_unlabeled_pages(2)
    assert all(cotrained_scores < 0.05) and all(cotrained_scores < baseline_scores / 3)


def test_scores_edge_case_rows_independently_of_partitioning(spark, rng):
    data = [
        (n, random_text(rng, 50).replace(" ", "!! " if n % 3 else " "))
        for n in range(90)
    ]
    data += [(*row, None) for row in make_edge_case_docs(rng)]
    docs = with_conflicting_columns(documents(spark, data))
    label_rows = [(n, int(n % 3 == 0)) for n in range(60)] + [
        (None, 1),
        (61, None),
        (-7, 1),
        (-1, 0),
    ]
    labels = make_labels_df(spark, label_rows * 2)
    scored_df = (model := cotrain(docs, labels, exchanges=1)).score(docs)
    classified_df = classify(docs.repartition(5), labels, exchanges=1)
    output_cols = "doc_id", "quality_score", "keep"
    scores = [rows(df.select(*output_cols)) for df in (scored_df, classified_df)]
    assert scores[0] == scores[1] and len(scores[0]) == len(data)
    assert all(0 < score < 1 for _, score, _ in scores[0])
    predictions = {doc_id: prediction for doc_id, *prediction in scores[0]}
    assert predictions[-1] == predictions[-2]
    assert [predictions[n][1] for n in range(60, 90)] == [
        n % 3 == 0 for n in range(60, 90)
    ]

    long_text = random_text(rng, 100_000)
    long_docs = documents(
        spark,
        [
            (0, f"{long_text} {long_text}"),
            (1, f"{long_text} {long_text.replace(' ', '!! ')}"),
        ],
    )
    assert rows(model.score(long_docs).select("doc_id", "keep")) == [
        (0, True),
        (1, False),
    ]


def test_keeps_all_documents_when_a_label_class_is_missing(spark, rng):
    docs = documents(spark, [(n, random_text(rng, 9)) for n in range(9)])
    empty_df = documents(spark, [])
    with pytest.warns(UserWarning, match="lack good or bad"):
        model = cotrain(
            docs, make_labels_df(spark, [(n, 1) for n in range(9)]), metadata=()
        )
        assert rows(classify(empty_df, make_labels_df(spark, []))) == []
    assert rows(model.score(docs).select("quality_score", "keep")) == [(0.5, True)] * 9
    assert rows(model.score(empty_df)) == []


def test_label_sample_is_capped_and_restricted_to_input_documents(spark):
    labels = spark.range(1000).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    sample = rows(sample_labels(spark.range(100).toDF("doc_id"), labels, "quality", 40))
    assert len(sample) == 40 and max(sample) < (100,)


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    targets = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    model = Logistic.fit(SparseRows.from_dense(features), targets, ridge=0.01)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.1)
