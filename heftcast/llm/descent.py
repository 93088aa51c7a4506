"""L-BFGS optimizer for a smooth convex loss over a fixed-size weight vector."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Objective, n_weights: int, evaluations: int, tolerance: float
) -> np.ndarray:
    """Minimize the objective with L-BFGS and a backtracking line search, starting from zero weights.

    Args:
        objective: Function that returns the loss and its gradient for a weight vector.
        evaluations: Maximum number of objective evaluations after the initial one.
        tolerance: Stop once a step's relative decrease in loss is at most this value.
    """
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step = -gradient / max(np.linalg.norm(gradient), 1e-12)
    for _ in range(evaluations):
        new_loss, new_gradient = objective(weights + step)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 4
            continue
        weights = weights + step
        if loss - new_loss <= tolerance * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
        step = -_apply_inverse_hessian(gradient, history)
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion, using recent (step, gradient difference) pairs."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
