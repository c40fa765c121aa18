"""Document quality classifier co-trained on two feature views (Blum and Mitchell, COLT 1998).

One classifier uses document content and the other uses page metadata. In each round, both score
all unlabelled documents and pass their most confident predictions to the other as pseudo-labels.
They are then calibrated and combined by cross-fitting: each labelled document is scored out of
fold, so even a small label set can be used for both training and calibration.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, struct, xxhash64

from visitlens.llm.corpus import (
    with_arrow_columns,
    broadcast_if_small,
    read_corpus_table,
    row_hash,
)
from visitlens.llm.fitting import Logistic, SparseRows, minimize, sample_labels, sigmoid
from visitlens.llm.quality_views import (
    NUM_FEATURES,
    to_sparse_rows,
    content_view,
    metadata_tags,
    metadata_view,
)
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

VIEWS = ("content", "metadata")

_L2_PENALTIES = {"content": 0.01, "metadata": 1.0}
_CV_FOLDS = 4
_SCORES_SCHEMA = (
    "quality_score double, keep boolean, content_score double, metadata_score double"
)


def _compute_views(texts: pa.Array, tags: pa.Array) -> dict[str, pa.Array]:
    return {"content": content_view(texts), "metadata": metadata_view(texts, tags)}


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers and the logistic regression that combines their logits."""

    metadata: Sequence[str]
    views: dict[str, Logistic]
    combined: Logistic
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each document's probability of being high quality and whether it meets ``threshold``.

        Adds ``quality_score``, ``keep``, and the calibrated per-view ``content_score`` and
        ``metadata_score``, replacing any existing columns with those names. Each row is scored on
        its full text and metadata, regardless of its id or any duplicates. Null text is treated
        as empty. Empty input returns an empty result.
        """

        def score_batch(texts: pa.Array, tags: pa.Array) -> dict:
            return self.verdicts(threshold, *_compute_views(texts, tags).values())

        return with_arrow_columns(
            docs, score_batch, _SCORES_SCHEMA, "text", metadata_tags(self.metadata)
        )

    def verdicts(self, threshold: float, *features: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :meth:`score` from each view's features."""
        logits = [
            self.views[view].logits(to_sparse_rows(packed))
            for view, packed in zip(VIEWS, features)
        ]
        probability = sigmoid(
            self.combined.logits(SparseRows.from_dense(np.column_stack(logits)))
        )
        view_scores = {
            f"{view}_score": sigmoid(view_logits)
            for view, view_logits in zip(VIEWS, logits)
        }
        return {
            "quality_score": probability,
            "keep": probability >= threshold,
            **view_scores,
        }


@dataclass(frozen=True)
class CotrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on the driver, using at most ``max_labelled`` labelled documents
    plus pseudo-labelled examples. In each of the ``exchanges`` rounds, a view pseudo-labels up to
    ``per_exchange`` examples whose predicted probability is at least ``confidence``, following
    the class distribution of the labels. Examples are selected from all remaining documents.
    ``metadata`` lists the page metadata columns.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 8_000
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not 0.5 <= self.confidence < 1:
            raise ValueError("need 0.5 <= confidence < 1")


def _rows(examples: pa.Table, view: str) -> SparseRows:
    rows = to_sparse_rows(examples[view].combine_chunks())
    pa.default_memory_pool().release_unused()  # Otherwise Arrow retains memory for each sample copy
    return rows


def _fit_view(
    examples: pa.Table, view: str, warm_start: Logistic | None = None
) -> Logistic:
    return Logistic.fit(
        _rows(examples, view),
        examples["label"].to_numpy(),
        _L2_PENALTIES[view],
        warm_start,
    )


def _extract_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Compute both views of each document and an ``example`` hash shared by exact duplicates."""
    tags = metadata_tags(metadata_cols).alias("tags")
    inputs = docs.select("doc_id", row_hash(docs).alias("row_hash"), "text", tags)
    features = with_arrow_columns(
        inputs, _compute_views, "content binary, metadata binary", "text", "tags"
    )
    return features.drop("text", "tags").withColumn("example", xxhash64(*VIEWS))


def _collect_labelled_examples(
    features: DataFrame, labels: DataFrame, max_labelled: int
) -> pa.Table:
    """Collect one example per labelled id, up to ``max_labelled``, sorted by label and hash."""
    return (
        features.join(
            broadcast(sample_labels(features, labels, "quality", max_labelled)),
            "doc_id",
        )
        .groupBy("doc_id", least("label", lit(1)).alias("label"))
        .agg(F.min(struct("example", *VIEWS)).alias("one"))
        .select("label", "one.*")
        .toArrow()
        .sort_by([("label", "ascending"), ("example", "ascending")])
    )


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: dict[str, Logistic],
    quotas: Sequence[int],
    min_confidence: float,
) -> pa.Table:
    """Select the most confident predictions for each view (``teacher``) and ``label``."""

    def predict_logits(*features: pa.Array) -> dict:
        return {
            view: classifiers[view].logits(to_sparse_rows(packed))
            for view, packed in zip(VIEWS, features)
        }

    def select_top_examples(view: str, label: int) -> DataFrame:
        margin = col(view) if label else -col(view)
        return (
            scored.filter(
                margin >= float(np.log(min_confidence / (1 - min_confidence)))
            )
            .orderBy(margin.desc(), "example")
            .limit(quotas[label])
            .select("example", lit(label).alias("label"), lit(view).alias("teacher"))
        )

    with scratch_space(unlabelled.sparkSession):
        logits = with_arrow_columns(
            unlabelled, predict_logits, "content double, metadata double", *VIEWS
        )
        scored = materialize_to_parquet(logits.distinct())
        selections = (
            select_top_examples(view, label) for view in VIEWS for label in (0, 1)
        )
        pseudo_labelled = unlabelled.join(
            broadcast(reduce(DataFrame.union, selections)), "example"
        )
        return (
            pseudo_labelled.dropDuplicates(["example", "teacher"])
            .toArrow()
            .sort_by("example")
        )


def _out_of_fold_logits(
    examples: pa.Table, labels: np.ndarray, view: str
) -> np.ndarray:
    """Compute out-of-fold logits for the labelled rows, which come first in ``examples``.

    If a class has only one example, it is never held out, because every fit needs both classes.
    """
    folds = np.arange(len(labels)) % _CV_FOLDS
    logits = np.zeros(len(labels))
    can_hold_out = np.bincount(labels)[labels] > 1
    for fold in np.unique(folds):
        train_mask = np.ones(len(examples), bool)
        train_mask[: len(labels)] = ~(can_hold_out & (folds == fold))
        held_out = _rows(examples.take(np.flatnonzero(folds == fold)), view)
        logits[folds == fold] = _fit_view(examples.filter(train_mask), view).logits(
            held_out
        )
    return logits


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> Logistic:
    """Fit Platt scaling on one or more columns of logits.

    The log-slopes have a standard normal prior. This keeps the slopes positive and prevents a
    small label set from flattening or inverting a classifier's predictions.
    """
    num_neg, num_pos = np.bincount(labels)
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_slopes = params[:-1]
        scaled = logits @ np.exp(log_slopes) + params[-1]
        errors = sigmoid(scaled) - targets
        loss = (
            np.sum(np.logaddexp(0, scaled) - targets * scaled)
            + log_slopes @ log_slopes / 2
        )
        return loss, np.append(
            errors @ logits * np.exp(log_slopes) + log_slopes, errors.sum()
        )

    best_params = minimize(objective, np.zeros(logits.shape[1] + 1), tolerance=1e-10)
    return Logistic(np.exp(best_params[:-1]), best_params[-1])


def _calibrate_classifiers(
    classifiers: dict[str, Logistic], examples: dict[str, pa.Table], labels: np.ndarray
) -> tuple[dict[str, Logistic], Logistic]:
    """Calibrate each view's classifier and fit a combined model on the calibrated logits."""
    calibrated, calibrated_logits = {}, []
    for view, classifier in classifiers.items():
        logits = _out_of_fold_logits(examples[view], labels, view)
        platt = _fit_platt_scaling(logits[:, None], labels)
        [slope] = platt.weights
        calibrated[view] = Logistic(
            slope * classifier.weights, slope * classifier.bias + platt.bias
        )
        calibrated_logits.append(slope * logits + platt.bias)
    return calibrated, _fit_platt_scaling(np.column_stack(calibrated_logits), labels)


def _train(
    features: DataFrame, labels: DataFrame, config: CotrainingConfig
) -> QualityModel:
    labelled = _collect_labelled_examples(features, labels, config.max_labelled)
    label_values = labelled["label"].to_numpy()
    seen_hashes = labelled["example"].to_numpy()
    class_counts = np.bincount(label_values, minlength=2)
    if not class_counts.all():
        warnings.warn(
            "the labels lack good or bad documents, so all score one half", stacklevel=3
        )
        fallback_views = dict.fromkeys(VIEWS, Logistic(np.zeros(NUM_FEATURES), 0.0))
        fallback_combined = Logistic(np.zeros(len(VIEWS)), 0.0)
        return QualityModel(
            config.metadata, fallback_views, fallback_combined, dict.fromkeys(VIEWS, 0)
        )

    quotas = (
        np.ceil(config.per_exchange * class_counts / len(labelled)).astype(int).tolist()
    )
    examples = dict.fromkeys(VIEWS, labelled)
    classifiers = {view: _fit_view(labelled, view) for view in VIEWS}
    for _ in range(config.exchanges):
        seen_df = broadcast(
            features.sparkSession.createDataFrame(pa.table({"example": seen_hashes}))
        )
        unlabelled = features.select("example", *VIEWS).join(
            seen_df, "example", "left_anti"
        )
        pseudo_labelled = _select_most_confident(
            unlabelled, classifiers, quotas, config.confidence
        )
        seen_hashes = np.append(seen_hashes, pseudo_labelled["example"])
        for view in VIEWS:
            new_examples = pseudo_labelled.filter(pc.field("teacher") != view).select(
                labelled.column_names
            )
            examples[view] = pa.concat_tables(
                [examples[view], new_examples.cast(labelled.schema)]
            )
            classifiers[view] = _fit_view(examples[view], view, classifiers[view])

    pseudo_label_counts = {view: len(examples[view]) - len(labelled) for view in VIEWS}
    return QualityModel(
        config.metadata,
        *_calibrate_classifiers(classifiers, examples, label_values),
        pseudo_label_counts,
    )


def cotrain(docs: DataFrame, labels: DataFrame, **options) -> QualityModel:
    """Co-train a model on ``docs``, some of which have a ``quality`` of 0 or 1 in ``labels``.

    See :class:`CotrainingConfig` for options. Null text is treated as empty and null metadata as
    its own category. Rows without an id or label are unlabelled, and duplicate rows count as one
    example. Training needs only one label per class. If a class has no labels (e.g. the input is
    empty), a warning is issued, every score is 0.5, and all documents are kept.
    """
    config = CotrainingConfig(**options)
    with scratch_space(docs.sparkSession):
        return _train(
            materialize_to_parquet(_extract_features(docs, config.metadata)),
            labels,
            config,
        )


def _train_and_score(
    docs: DataFrame, labels: DataFrame, threshold: float, config: CotrainingConfig
) -> DataFrame:
    """Train a model and return each row's id, hash and scores, reusing materialized features."""
    features = materialize_to_parquet(_extract_features(docs, config.metadata))
    score_batch = partial(_train(features, labels, config).verdicts, threshold)
    pa.default_memory_pool().release_unused()
    return with_arrow_columns(features, score_batch, _SCORES_SCHEMA, *VIEWS).drop(
        "example", *VIEWS
    )


def classify(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **options
) -> DataFrame:
    """Return each row's ``doc_id`` and the scores from ``cotrain(docs, labels).score(docs)``.

    Unlike calling the two separately, this computes the document features only once.
    """
    with scratch_space(docs.sparkSession) as persist:
        return persist(
            _train_and_score(docs, labels, threshold, CotrainingConfig(**options)).drop(
                "row_hash"
            )
        )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **options
) -> DataFrame:
    """Return the rows accepted by :func:`classify`, preserving all columns and duplicates."""
    temp_col = f"rejected_{uuid4().hex}"
    with scratch_space(docs.sparkSession) as persist:
        rejected = _train_and_score(
            docs, labels, threshold, CotrainingConfig(**options)
        ).filter("not keep")
        rejected_keys = persist(
            rejected.select(struct("doc_id", "row_hash").alias(temp_col))
        )
    key = col(temp_col)
    join_condition = col("doc_id").eqNullSafe(key["doc_id"]) & (
        row_hash(docs) == key["row_hash"]
    )
    return docs.join(
        broadcast_if_small(rejected_keys.distinct()), join_condition, "left_anti"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality scores and ``keep`` flag for each document in the corpus."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify(docs, labels)
