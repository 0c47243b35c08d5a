"""Minimize a smooth convex loss in few evaluations, since each one may run a Spark job."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

HISTORY_SIZE = 10

# Accept a step once it achieves this fraction of the decrease predicted by the gradient.
_ARMIJO_CONSTANT = 1e-4

# Maximum change to any weight in one step; larger jumps in log odds are unreliable.
_MAX_STEP_SIZE = 2.0


def minimize(
    loss_fn: LossFunction,
    initial_weights: np.ndarray,
    hessian_diag: np.ndarray,
    max_evaluations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize ``loss_fn``, which returns a loss and gradient, with L-BFGS (Liu and Nocedal 1989).

    ``hessian_diag`` is a rough estimate of the Hessian's diagonal. The search stops when two
    consecutive steps have a relative improvement of at most ``tolerance``.
    """
    weights, (loss, gradient) = initial_weights, loss_fn(initial_weights)
    history = deque(maxlen=HISTORY_SIZE)
    n_stalled_steps = 0
    step = None
    for _ in range(max_evaluations - 1):
        if n_stalled_steps == 2 or not gradient.any():
            break
        if step is None:
            step = _direction(gradient, history, hessian_diag)
            step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        new_loss, new_gradient = loss_fn(weights + step)
        if new_loss > loss + _ARMIJO_CONSTANT * (gradient @ step):
            step /= 3
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        n_stalled_steps = (
            n_stalled_steps + 1 if loss - new_loss <= tolerance * new_loss else 0
        )
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step = None
    return weights


def _direction(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over past steps and gradient changes."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
