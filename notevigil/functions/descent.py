"""Minimising a smooth function inside one task."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """L-BFGS on a function that gives its value and gradient, until the value stops falling."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        point = point + step
        if value - trial[0] <= tolerance * abs(value):
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        value, gradient = trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """The gradient times the inverse curvature that the recent steps and changes suggest."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, shares = gradient.copy(), []
    for step, change in reversed(history):
        shares.append((step @ direction) / (step @ change))
        direction -= shares[-1] * change
    step, change = history[-1]
    direction *= (step @ change) / (change @ change)
    for (step, change), share in zip(history, reversed(shares)):
        direction += step * (share - (change @ direction) / (step @ change))
    return direction
