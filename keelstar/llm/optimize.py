"""Gradient descent optimizer for fitting the small models in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.99
_TINY = 1e-8


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run deterministic full-batch Adam with linear learning rate decay and ``floor`` as the parameter lower bound."""
    params = x0.astype(float)
    avg_grad = np.zeros(len(x0))
    avg_sq_grad = np.zeros(len(x0))
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        avg_grad += (1 - _MOMENTUM) * (grad - avg_grad)
        avg_sq_grad += (1 - _SCALE_MOMENTUM) * (grad**2 - avg_sq_grad)
        direction = (
            avg_grad
            / (1 - _MOMENTUM**step)
            / (np.sqrt(avg_sq_grad / (1 - _SCALE_MOMENTUM**step)) + _TINY)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * direction, floor)
    return params
