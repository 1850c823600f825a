"""Numerical helpers for fitting text classifiers on size-limited samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_COLUMN_BATCH_SIZE = 2**15
_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 5000
_RELATIVE_TOLERANCE = 1e-9
_SUFFICIENT_DECREASE = 1e-4


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def select_by_g_test(
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    n_pos: float,
    n_neg: float,
    min_z_score: float,
) -> np.ndarray:
    """Return the indices of features whose counts differ significantly between two classes (G-test).

    Expected counts are proportional to the class sizes. `min_z_score` is the threshold in standard errors.
    """
    selected = []
    for start in range(0, len(pos_counts), _COLUMN_BATCH_SIZE):
        observed = np.stack(
            [
                counts[start : start + _COLUMN_BATCH_SIZE]
                for counts in (pos_counts, neg_counts)
            ]
        )
        expected = np.outer(
            [n_pos, n_neg], observed.sum(axis=0) / max(1, n_pos + n_neg)
        )
        log_ratio = np.log(
            np.divide(
                observed, expected, out=np.ones(observed.shape), where=observed > 0
            )
        )
        selected.append(
            start
            + np.flatnonzero(2 * (observed * log_ratio).sum(axis=0) >= min_z_score**2)
        )
    return np.concatenate(selected)


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. `loss_fn` must return the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -(gradient @ step) <= _RELATIVE_TOLERANCE * max(1.0, abs(loss)):
                return params
            new_loss, new_gradient = loss_fn(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    raise RuntimeError(f"the fit did not converge in {_MAX_ITERATIONS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
