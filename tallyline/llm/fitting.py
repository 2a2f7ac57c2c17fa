"""Shared training utilities: bounded sampling of labelled rows, feature lookup and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyline.llm.columns import row_hash

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-6
_MIN_STEP_SIZE = 1e-8


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by content hash."""
    return df.orderBy(row_hash(df)).limit(max_rows)


def lookup_feature_indices(
    features: np.ndarray, known_features: np.ndarray
) -> np.ndarray:
    """Return the index of each feature hash in `known_features`, or `len(known_features)` if it is missing."""
    indices = pc.index_in(pa.array(features.ravel()), pa.array(known_features))
    return indices.fill_null(len(known_features)).to_numpy().reshape(features.shape)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `objective` must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction = -_newton_direction(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            if (step_size := step_size / 4) < _MIN_STEP_SIZE:
                return x
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        converged = value - new_value <= _CONVERGENCE_TOLERANCE * max(abs(value), 1)
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return x


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction
