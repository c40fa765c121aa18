"""Fit linear models on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from visitlens.llm.arrays import concat_ranges
from visitlens.operators.joins import semi_join

LOGISTIC_TOLERANCE = 1e-4

_LBFGS_HISTORY_SIZE = 8
_DENSE_ROWS = 1024


def sample_labels(
    docs: DataFrame, labels: DataFrame, column: str, max_docs: int
) -> DataFrame:
    """Return ``(doc_id, label)`` for up to ``max_docs`` labelled documents, sampled by id hash.

    Null ids and null or negative labels are ignored. A document with several gets the highest.
    """
    return (
        semi_join(labels.select("doc_id", col(column).cast("int")), docs, "doc_id")
        .filter(col(column) >= 0)
        .groupBy("doc_id")
        .agg(F.max(column).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``width`` columns. Row ``i`` has entries ``offsets[i]:offsets[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Convert a dense matrix, storing every entry including zeros."""
        n_rows, n_cols = matrix.shape
        offsets = n_cols * np.arange(n_rows + 1)
        return cls(np.tile(np.arange(n_cols), n_rows), matrix.ravel(), offsets, n_cols)

    def among(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns, in the given order."""
        new_indices = (
            pc.index_in(self.columns, pa.array(columns)).fill_null(-1).to_numpy()
        )
        selected = np.flatnonzero(new_indices >= 0)
        offsets = np.searchsorted(selected, self.offsets)
        return SparseRows(
            new_indices[selected].astype(np.intp),
            self.values[selected],
            offsets,
            len(columns),
        )

    def dense_blocks(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, dense block) batches for the given rows and columns."""
        column_map = np.full(self.width, -1)
        column_map[columns] = np.arange(len(columns))
        for batch_start in range(0, len(rows), _DENSE_ROWS):
            row_indices = rows[batch_start : batch_start + _DENSE_ROWS]
            starts = self.offsets[row_indices]
            ends = self.offsets[row_indices + 1]
            entries = concat_ranges(starts, ends)
            entry_rows = np.repeat(np.arange(len(ends)), ends - starts)
            dense = np.zeros(
                (len(row_indices), len(columns) + 1)
            )  # Unselected columns map to -1
            dense[entry_rows, column_map[self.columns[entries]]] = self.values[entries]
            yield row_indices, dense[:, :-1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty))
        products = weights[self.columns]
        products *= self.values
        sums[non_empty] = np.add.reduceat(products, self.offsets[:-1][non_empty])
        return sums

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X.T @ weights``."""
        products = np.repeat(weights, np.diff(self.offsets))
        products *= self.values
        return np.bincount(self.columns, products, self.width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    point, (loss, gradient) = start, objective(start)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        while True:
            step = (next_point := point + direction) - point
            if (trial := objective(next_point))[0] <= loss + 1e-4 * min(
                gradient @ step, 0
            ):
                break
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        point, (loss, gradient) = next_point, trial
        if improvement <= tolerance * max(loss, 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - grad_delta @ gradient / (step @ grad_delta)
        )
    return gradient


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        targets: np.ndarray,
        ridge: float,
        start: "Logistic | None" = None,
    ) -> "Logistic":
        """Fit to targets in [0, 1], optionally warm-starting from the ``start`` model."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-1]
            logits = features.times(weights) + params[-1]
            errors = sigmoid(logits) - targets
            loss = np.sum(np.logaddexp(0, logits) - targets * logits)
            gradient = np.append(
                features.transposed_times(errors) + ridge * weights, errors.sum()
            )
            return loss + ridge / 2 * (weights @ weights), gradient

        initial = (
            np.append(start.weights, start.bias)
            if start
            else np.zeros(features.width + 1)
        )
        solution = minimize(objective, initial, tolerance=LOGISTIC_TOLERANCE)
        return cls(solution[:-1], solution[-1])

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features.times(self.weights) + self.bias
