"""Score toxicity severity with ordinal regression on hashed word features.

Each word and its stems are hashed into ``NUM_FEATURES`` columns, and a lasso penalty selects among
them. Weights are constrained to be non-negative so that polite words cannot offset an insult.

Training features stay on the executors. Spark finds the columns whose gradient exceeds the penalty,
only those are fitted on the driver, and this repeats until no other column improves the objective.
The result is the optimum over all columns (Perkins, Lacker and Theiler, JMLR 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, sqrt, xxhash64

from visitlens.llm.arrays import offsets_to_row_indices, pack, unpack
from visitlens.llm.corpus import with_arrow_columns, read_corpus_table, iter_slices
from visitlens.llm.fitting import SparseRows, sample_labels
from visitlens.llm.ordinal import Ordinal
from visitlens.llm.words import NOT_ALPHANUMERIC, hash_words, split_words
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

NUM_FEATURES = 1 << 24

# Prefixes of these lengths are also counted as stems, so inflected forms share features.
STEM_LENGTHS = (4, 6)

# Length normalization pivot: term counts are halved in a text with this many words.
PIVOT_WORDS = 200

_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])
_NEW_COLUMNS_PER_PASS = 500
_GRADIENT_SCALE = 1e8  # Sum gradients as integers so the result is order-independent


def hashed_features(
    texts: pa.Array, selected_columns: np.ndarray | None = None
) -> SparseRows:
    """Return length-normalized counts of hashed words and stems for each text.

    If ``selected_columns`` is given, all other columns are left empty.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.spellings.cast(pa.string()))
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    lengths = pc.utf8_length(vocabulary).to_numpy()
    row_indices = offsets_to_row_indices(words.offsets)
    flat_indices = []
    for stem_length in (0, *STEM_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
            if stem_length
            else vocabulary
        )
        columns = ((hash_words(terms) + stem_length) % NUM_FEATURES).astype(np.int64)
        is_used = (
            (lengths >= stem_length)
            & (selected_columns is None or np.isin(columns, selected_columns))
        )[indices]
        flat_indices.append(
            row_indices[is_used] * NUM_FEATURES + columns[indices[is_used]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, NUM_FEATURES)
    values = counts / (1 + words.counts[rows] / PIVOT_WORDS)
    return SparseRows(
        columns, values, np.searchsorted(rows, np.arange(len(texts) + 1)), NUM_FEATURES
    )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression on :func:`hashed_features`."""

    regression: Ordinal

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each document's ``expected_severity`` and its median ``grade``.

        ``toxic_chance`` is the probability of a grade above 0, and ``toxic`` is true when it is at
        least ``threshold``. Each row is scored on its full text alone, regardless of its id or any
        duplicates. Null and empty texts have no words. Existing columns with the same names are
        replaced, and empty input returns no rows.
        """
        regression = self.regression
        grades = self.regression.grades

        def score_batch(texts: pa.Array) -> dict:
            probabilities = regression.chances(
                hashed_features(texts, regression.columns)
            )
            toxic_probability = probabilities @ (grades > 0)
            return {
                "expected_severity": probabilities @ grades,
                "grade": grades[np.argmax(probabilities.cumsum(axis=1) > 0.5, axis=1)],
                "toxic_chance": toxic_probability,
                "toxic": toxic_probability >= threshold,
            }

        schema = (
            "expected_severity double, grade int, toxic_chance double, toxic boolean"
        )
        return with_arrow_columns(docs, score_batch, schema, "text")


def _pack_features(rows: SparseRows) -> dict:
    entries = np.empty(len(rows.columns), _ENTRY_DTYPE)
    entries["column"], entries["value"] = rows.columns, rows.values
    return {"features": pack(entries, rows.offsets)}


def _unpacked(features: pa.Array) -> SparseRows:
    entries, offsets = unpack(features, _ENTRY_DTYPE)
    return SparseRows(entries["column"], entries["value"], offsets, NUM_FEATURES)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(example, label, features)`` for each distinct labelled text."""
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(labels), "doc_id")
        .groupBy(xxhash64("text").alias("example"))
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )
    featurized = with_arrow_columns(
        labelled,
        lambda texts: _pack_features(hashed_features(texts)),
        "features binary",
        "text",
    )
    return featurized.drop("text")


@dataclass(frozen=True)
class _Trainer:
    """Trains on the materialized ``examples`` listed in ``ids``, which must be sorted ascending."""

    examples: DataFrame
    ids: np.ndarray
    lasso: float
    ridge: float

    def fit(self, grades: np.ndarray, candidates: np.ndarray) -> Ordinal:
        """Fit the optimal model over all feature columns, trying ``candidates`` first."""
        model = Ordinal.of_shares(grades)
        active_set = candidates
        if len(model.grades) < 2:
            return model
        while True:
            if len(candidates):
                model = model.refitted(
                    self.rows(active_set), grades, candidates, self.lasso, self.ridge
                )
            candidates = self._promising_columns(model, grades)
            if np.isin(candidates, active_set).all():
                return model
            active_set = np.append(model.columns, candidates)

    def rows(self, columns: np.ndarray) -> SparseRows:
        """Collect the examples' features, restricted to ``columns`` in the given order."""

        def select_features(features: pa.Array) -> dict:
            return _pack_features(_unpacked(features).among(columns))

        ids_df = self.examples.sparkSession.createDataFrame(
            pa.table({"example": self.ids})
        )
        selected = self.examples.join(broadcast(ids_df), "example")
        table = with_arrow_columns(
            selected, select_features, "features binary", "features"
        )
        rows = _unpacked(
            table.toArrow().sort_by("example")["features"].combine_chunks()
        )
        pa.default_memory_pool().release_unused()  # Arrow otherwise retains each copy's memory
        return SparseRows(
            rows.columns.astype(np.intp), rows.values, rows.offsets, len(columns)
        )

    def _promising_columns(self, model: Ordinal, grades: np.ndarray) -> np.ndarray:
        """Return the top-ranked inactive columns whose gradient exceeds the lasso penalty."""
        ids = self.ids

        def compute_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[span]
                for batch in batches
                for span in iter_slices(batch["features"])
            ):
                chunk = chunk.filter(np.isin(chunk["example"], ids))
                rows = _unpacked(chunk["features"])
                residuals = model.residuals(
                    rows, grades[np.searchsorted(ids, chunk["example"])]
                )
                grads = residuals[offsets_to_row_indices(rows.offsets)] * rows.values
                grad, grad_sq = np.rint(
                    _GRADIENT_SCALE * np.stack([grads, grads**2])
                ).astype(int)
                entries = pa.table(
                    {"column": rows.columns, "gain": grad, "noise": grad_sq}
                )
                sums = entries.group_by("column").aggregate(
                    [("gain", "sum"), ("noise", "sum")]
                )
                yield from sums.to_batches()

        net_gain = F.sum("gain_sum") - 1.01 * self.lasso * _GRADIENT_SCALE
        top_columns = (
            self.examples.mapInArrow(
                compute_gradients, "column int, gain_sum long, noise_sum long"
            )
            .groupBy("column")
            .agg((net_gain / sqrt(1 + F.sum("noise_sum"))).alias("promise"))
            .filter(col("promise") > 0)
            .orderBy(desc("promise"), "column")
            .limit(_NEW_COLUMNS_PER_PASS + 2 * len(model.columns))
        )
        return np.setdiff1d(top_columns.toArrow()["column"], model.columns)


def grade_by_density(toxic: np.ndarray, density: np.ndarray, levels: int) -> np.ndarray:
    """Assign grade 0 to clean examples, and 1 to ``levels`` to toxic ones by density quantile.

    Examples with equal density all get the lowest grade that any of them would receive.
    """
    bin_edges = (
        np.quantile(density[toxic], np.arange(1, levels) / levels)
        if toxic.any()
        else []
    )
    return np.where(toxic, 1 + np.searchsorted(bin_edges, density), 0)


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    derived_levels: int = 0,
    max_labelled: int = 50_000,
    lasso: float = 0.2,
    ridge: float = 0.02,
) -> SeverityModel:
    """Train on at most ``max_labelled`` documents with a non-negative ``label_col`` in ``labels``.

    For binary labels, set ``derived_levels`` to grade toxic documents by the density of the words
    that an initial fit identifies as abusive; see :func:`grade_by_density`.

    Null ids and grades are ignored, and a null text has no words. Examples are deduplicated by
    text, keeping the highest grade, so widely copied pages are not overweighted. With no examples,
    the model always predicts grade 0.
    """
    with scratch_space(docs.sparkSession):
        examples = materialize_to_parquet(
            _build_training_examples(
                docs, sample_labels(docs, labels, label_col, max_labelled)
            )
        )
        sample = (
            examples.drop("features").orderBy("example").limit(max_labelled).toArrow()
        )
        trainer = _Trainer(examples, sample["example"].to_numpy(), lasso, ridge)
        grades = sample["label"].to_numpy()
        model = trainer.fit(grades, np.zeros(0, int))
        if derived_levels:
            density = trainer.rows(model.columns).times(model.weights)
            grades = grade_by_density(grades > 0, density, derived_levels)
            model = trainer.fit(grades, model.columns)
    return SeverityModel(model)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and whether it is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_severity(docs, labels, derived_levels=3).score(docs).drop("text")
