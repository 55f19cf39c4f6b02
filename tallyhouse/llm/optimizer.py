"""Gradient-based optimizer for training the package's small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with linear learning rate decay and return the final weights."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient * gradient - second_moment)
        bias_correction = 1 - 0.9**step
        weights -= (
            rate
            * (1 - (step - 1) / steps)
            * (first_moment / bias_correction)
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return weights
