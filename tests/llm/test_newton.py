"""Test bounded Newton steps against brute-force search, and convergence of multi-block fits."""

from itertools import product
from unittest import mock

import numpy as np
import pytest

from visitlens.llm import newton, ordinal
from visitlens.llm.fitting import SparseRows
from visitlens.llm.ordinal import Ordinal

pytestmark = pytest.mark.filterwarnings("error")


def brute_force_bounded_step(
    hessian: np.ndarray, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    feasible_steps = []
    for is_free in map(np.array, product([False, True], repeat=len(gradient))):
        step = np.where(is_free, 0, lower_bounds)
        free_gradient = (gradient + hessian @ step)[is_free]
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -free_gradient
        )
        feasible_steps += [step] if (step >= lower_bounds).all() else []
    return min(feasible_steps, key=lambda step: (gradient + hessian @ step / 2) @ step)


def make_ordinal_dataset() -> tuple[SparseRows, np.ndarray]:
    """Return features (30 word counts, 10 stem counts duplicating the first ten) and grades."""
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.3, (3000, 30)).astype(float)
    latent = counts[:, :15] @ rng.uniform(0.5, 2, 15) + rng.logistic(size=len(counts))
    features = SparseRows.from_dense(np.hstack([counts, counts[:, :10]]))
    return features, np.searchsorted([5, 7, 9], latent)


def fit_ordinal_model(features: SparseRows, grades: np.ndarray) -> Ordinal:
    return Ordinal.of_shares(grades).refitted(
        features, grades, np.arange(features.width), 0.2, 0.02
    )


@pytest.mark.parametrize("seed", range(10))
def test_bounded_step_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(9, 7)) + rng.normal(0, 3, (9, 1))
    problem = factors.T @ factors, rng.normal(0, 5, 7), -rng.choice([0, 0.1, 2], 7)
    assert newton.bounded_step(*problem, 1e-9) == pytest.approx(
        brute_force_bounded_step(*problem), abs=1e-4
    )


def test_duplicate_features_converge_quickly_to_equal_weights():
    with mock.patch.object(
        ordinal, "_curvature", wraps=ordinal._curvature
    ) as curvature_spy:
        model = fit_ordinal_model(*make_ordinal_dataset())
    weights = dict(zip(model.columns, model.weights))
    assert [weights[n] for n in range(10)] == pytest.approx(
        [weights[30 + n] for n in range(10)]
    )
    assert curvature_spy.call_count <= 15


def test_multi_block_fit_matches_single_block_fit():
    features, grades = make_ordinal_dataset()
    single_block = fit_ordinal_model(features, grades)
    with mock.patch.object(newton, "BLOCK_SIZE", 16):
        multi_block = fit_ordinal_model(features, grades)
    assert multi_block.chances(features) == pytest.approx(
        single_block.chances(features), abs=1e-5
    )


def test_warns_when_iteration_limit_is_reached():
    with mock.patch.object(newton, "_STEPS_PER_BLOCK", 1), pytest.warns(
        match="stopped short"
    ):
        fit_ordinal_model(*make_ordinal_dataset())
