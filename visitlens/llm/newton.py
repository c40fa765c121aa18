"""Block-coordinate Newton minimisation of a convex function subject to lower bounds.

Each step solves a bound-constrained quadratic model of the function (Lee, Sun and Saunders, SIAM
2014), so nearly collinear features, such as a word and its stem, need no extra iterations.
"""

import math
import warnings
from collections.abc import Callable

import numpy as np

# Maximum Hessian dimension, regardless of the number of coordinates.
BLOCK_SIZE = 768

_STEPS_PER_BLOCK = 200
_INNER_STEPS = 30
_HESSIAN_DAMPING = 1e-9
_ROUNDING_TOLERANCE = (
    1e-13  # Relative; the final steps improve the loss by less than rounding error
)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize_in_blocks(
    objective: Objective,
    hessian: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise ``objective`` until no free coordinate's absolute gradient exceeds ``tolerance``.

    ``objective`` returns the value and gradient at a point, and ``hessian`` returns the Hessian for
    a sorted block of coordinates. Each step updates the unbounded coordinates and the others with
    the largest absolute gradients. If the iteration limit is reached, the best point so far is
    returned with a warning.
    """
    point, (loss, gradient) = start, objective(start)
    for _ in range(_STEPS_PER_BLOCK * math.ceil(len(start) / BLOCK_SIZE)):
        free = np.flatnonzero((point > lower_bounds) | (gradient < 0))
        if np.abs(gradient[free]).max(initial=0) <= tolerance:
            return point
        priority = np.where(np.isfinite(lower_bounds), np.abs(gradient), np.inf)[free]
        block = np.sort(free[np.argsort(priority)[-BLOCK_SIZE:]])
        step = np.zeros(len(point))
        step_bounds = (lower_bounds - point)[block]
        step[block] = bounded_step(
            hessian(point, block), gradient[block], step_bounds, tolerance / 10
        )
        point, loss, gradient = _descend(
            objective, point, loss, gradient, step, lower_bounds
        )
    warnings.warn("the fit stopped short of its optimum", stacklevel=2)
    return point


def bounded_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a step that approximately minimises a quadratic subject to ``lower_bounds``."""
    hessian = hessian + _HESSIAN_DAMPING * np.diag(1 + hessian.diagonal())

    def quadratic(step: np.ndarray) -> tuple[float, np.ndarray]:
        model_gradient = gradient + hessian @ step
        return (gradient + model_gradient) @ step / 2, model_gradient

    step, value, model_gradient = np.zeros(len(gradient)), 0.0, gradient
    for _ in range(_INNER_STEPS):
        free = np.flatnonzero((step > lower_bounds) | (model_gradient < 0))
        if np.abs(model_gradient[free]).max(initial=0) <= tolerance:
            break
        while True:
            direction = np.zeros(len(step))
            direction[free] = np.linalg.solve(
                hessian[np.ix_(free, free)], -model_gradient[free]
            )
            is_blocked = ((step <= lower_bounds) & (direction < 0))[free]
            if not is_blocked.any():
                break
            free = free[~is_blocked]
        step, value, model_gradient = _descend(
            quadratic, step, value, model_gradient, direction, lower_bounds
        )
    return step


def _descend(
    objective: Objective,
    point: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    step: np.ndarray,
    lower_bounds: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Run a projected backtracking line search and return the new point, loss and gradient."""
    while True:
        trial_point = np.maximum(point + step, lower_bounds)
        armijo_bound = (
            loss
            + 1e-4 * min(gradient @ (trial_point - point), 0)
            + _ROUNDING_TOLERANCE * abs(loss)
        )
        if (trial_result := objective(trial_point))[0] <= armijo_bound:
            return trial_point, *trial_result
        step = step / 2
