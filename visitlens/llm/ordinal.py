"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

The probability of a grade above ``k`` is ``sigmoid(weights . features - thresholds[k])``.
All grades share the weights, and the thresholds are ordered.
"""

from dataclasses import dataclass

import numpy as np

from visitlens.llm.fitting import SparseRows, sigmoid
from visitlens.llm.newton import minimize_in_blocks

# The lowest-curvature examples, up to this fraction of the total curvature, are skipped in the
# Hessian's weight terms. They count in full in the loss and gradient, so the optimum is unchanged.
_NEGLIGIBLE_CURVATURE = 1e-3


def _margins(
    latent: np.ndarray, ranks: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower margin, upper margin and threshold gap factor for each example's grade.

    The grade's probability is ``sigmoid(-lower_margin) * sigmoid(-upper_margin) * gap_factor``.
    """
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (
        cutpoints[ranks] - latent,
        latent - cutpoints[ranks + 1],
        -np.expm1(-np.diff(cutpoints))[ranks],
    )


def _nll_and_gradients(
    latent: np.ndarray, ranks: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. latent scores and thresholds."""
    lower_margin, upper_margin, gap_factor = _margins(latent, ranks, thresholds)
    loss = np.sum(
        np.logaddexp(0, lower_margin)
        + np.logaddexp(0, upper_margin)
        - np.log(gap_factor)
    )
    prob_below = sigmoid(lower_margin)
    prob_above = sigmoid(upper_margin)
    gap_grad = 1 - 1 / gap_factor
    cutpoint_grad = np.bincount(ranks, prob_below - gap_grad, len(thresholds) + 2)
    cutpoint_grad += np.bincount(ranks + 1, gap_grad - prob_above, len(cutpoint_grad))
    return loss, prob_above - prob_below, cutpoint_grad[1:-1]


def _curvature(
    rows: SparseRows, ranks: np.ndarray, point: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood Hessian for the ``columns`` weights, then all thresholds."""
    weights, thresholds = np.split(point, [rows.width])
    lower_margin, upper_margin, gap_factor = _margins(
        rows.times(weights), ranks, thresholds
    )
    lower_curvature, upper_curvature = (
        sigmoid(margin) * sigmoid(-margin) for margin in (lower_margin, upper_margin)
    )
    is_lower, is_upper = (
        ranks[:, None] - offset == np.arange(len(thresholds)) for offset in (1, 0)
    )
    threshold_curvature = (
        lower_curvature[:, None] * is_lower + upper_curvature[:, None] * is_upper
    )
    gap_jacobian = 1.0 * is_upper - is_lower
    threshold_hessian = (
        np.diag(threshold_curvature.sum(axis=0))
        + (gap_jacobian.T * (1 - gap_factor) / gap_factor**2) @ gap_jacobian
    )

    order = np.argsort(row_curvature := lower_curvature + upper_curvature)
    active_rows = np.sort(
        order[
            np.cumsum(row_curvature[order])
            > _NEGLIGIBLE_CURVATURE * row_curvature.sum()
        ]
    )
    weight_hessian = np.zeros((len(columns),) * 2)
    cross_hessian = np.zeros((len(columns), len(thresholds)))
    for row_indices, dense in rows.dense_blocks(active_rows, columns):
        cross_hessian -= dense.T @ threshold_curvature[row_indices]
        dense *= np.sqrt(row_curvature[row_indices, None])
        weight_hessian += dense.T @ dense
    return np.block(
        [[weight_hessian, cross_hessian], [cross_hessian.T, threshold_hessian]]
    )


@dataclass(frozen=True)
class Ordinal:
    """Ordinal model with a weight per selected column and thresholds between ascending grades."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def of_shares(cls, labels: np.ndarray) -> "Ordinal":
        """Fit a thresholds-only model to the label frequencies. Without labels, predict grade 0."""
        grades, counts = np.unique(labels if len(labels) else [0], return_counts=True)
        cumulative = np.cumsum(counts)[:-1]
        return cls(
            np.zeros(0, int),
            np.zeros(0),
            np.log(cumulative / (len(labels) - cumulative)),
            grades,
        )

    def latent(self, rows: SparseRows) -> np.ndarray:
        """Return each row's latent score: the weighted sum of its features."""
        return rows.among(self.columns).times(self.weights)

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        return -np.diff(
            sigmoid(self.latent(rows)[:, None] - self.thresholds), prepend=1, append=0
        )

    def residuals(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the derivative of each row's log-likelihood with respect to its latent score."""
        ranks = np.searchsorted(self.grades, labels)
        return -_nll_and_gradients(self.latent(rows), ranks, self.thresholds)[1]

    def refitted(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        new_columns: np.ndarray,
        lasso: float,
        ridge: float,
    ) -> "Ordinal":
        """Refit on the current columns plus ``new_columns``, with L1 and L2 regularisation.

        ``rows`` must have exactly those columns, in that order. Weights are constrained to be
        non-negative, and columns with zero weight are dropped from the returned model.
        """
        columns = np.append(self.columns, new_columns)
        ranks = np.searchsorted(self.grades, labels)
        n_features = len(columns)

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            weights, thresholds = np.split(point, [n_features])
            if np.any(np.diff(thresholds) <= 0):
                return np.inf, point
            loss, latent_grad, threshold_grad = _nll_and_gradients(
                rows.times(weights), ranks, thresholds
            )
            weight_grad = rows.transposed_times(latent_grad) + lasso + ridge * weights
            penalty = lasso * weights.sum() + ridge / 2 * (weights @ weights)
            return loss + penalty, np.append(weight_grad, threshold_grad)

        def hessian(point: np.ndarray, block: np.ndarray) -> np.ndarray:
            is_weight = block < n_features
            return _curvature(rows, ranks, point, block[is_weight]) + np.diag(
                ridge * is_weight
            )

        start = np.concatenate(
            [self.weights, np.zeros(len(new_columns)), self.thresholds]
        )
        lower_bounds = np.where(np.arange(len(start)) < n_features, 0, -np.inf)
        solution = minimize_in_blocks(objective, hessian, start, lower_bounds)
        nonzero = np.flatnonzero(solution[:n_features])
        return Ordinal(
            columns[nonzero], solution[nonzero], solution[n_features:], self.grades
        )
