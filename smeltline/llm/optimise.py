"""L-BFGS optimiser with optional L1 regularisation for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product on one thread, as BLAS thread pool overhead would dominate."""
    return np.einsum("i,i", left.ravel(), right.ravel())


def minimise(
    objective: Objective,
    initial_weights: np.ndarray,
    max_iter: int,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimise the loss plus an L1 penalty of strength ``l1``.

    ``objective`` returns the loss and its gradient. Uses orthant-wise L-BFGS (OWL-QN), which clips
    a penalised weight to zero instead of letting it change sign (Andrew and Gao, "Scalable Training
    of L1-Regularized Log-Linear Models", 2007).
    """

    def evaluate_with_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # An oversized step may overflow. The line search then rejects it and halves the step size.
        with np.errstate(all="ignore"):
            loss, gradient = objective(weights)
        return loss + np.sum(l1 * np.abs(weights)), gradient

    is_penalised = np.broadcast_to(l1, initial_weights.shape) > 0
    point, history = initial_weights, deque(maxlen=8)
    loss, gradient = evaluate_with_penalty(point)
    for _ in range(max_iter):
        pseudo_gradient = gradient + np.where(
            point == 0, -np.clip(gradient, -l1, l1), l1 * np.sign(point)
        )
        if not pseudo_gradient.any():
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.sign(np.where(point == 0, -pseudo_gradient, point))
        for step_size in 0.5 ** np.arange(30):
            trial = point + step_size * direction
            trial[is_penalised & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_gradient = evaluate_with_penalty(trial)
            if (
                -np.inf
                < trial_loss
                < loss + 1e-4 * min(dot(pseudo_gradient, trial - point), 0)
            ):
                break
        else:
            break
        if dot(trial - point, trial_gradient - gradient) > 0:
            history.append((trial - point, trial_gradient - gradient))
        has_converged = loss - trial_loss < 1e-7 * abs(loss)
        point, loss, gradient = trial, trial_loss, trial_gradient
        if has_converged:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.sqrt(dot(gradient, gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, result) / dot(step, gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= dot(step, gradient_delta) / dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - dot(gradient_delta, result) / dot(step, gradient_delta)
        ) * step
    return result
