"""Gradient descent optimizer for small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run deterministic full-batch Adam with linear learning rate decay to zero and `lowest` as a lower bound."""
    params = initial.astype(float)
    first_moment = np.zeros(len(initial))
    second_moment = np.zeros(len(initial))
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
