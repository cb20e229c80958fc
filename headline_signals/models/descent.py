"""L-BFGS for a bounded number of weights, where each objective evaluation is a distributed pass over the data.

The line search uses the strong Wolfe conditions (Nocedal and Wright, Numerical Optimization, 3.5, 3.6 and 7.4). The
constants and stopping criteria match MLlib's, so iteration counts are comparable across models.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_REMEMBERED_STEPS = 10
_COMPARED_LOSSES = 20
_TRIES = 10
_DECREASE, _FLATTENING, _GROWTH = 1e-4, 0.9, 1.5
_MIN_GRADIENT = 1e-8


class _LineSearchPoint(NamedTuple):
    """The objective evaluated at step size ``length`` along the search direction."""

    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over (step, gradient difference) pairs, newest first."""
    direction, alphas = -gradient, []
    for step, grad_diff in history:
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[0]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history[::-1], alphas[::-1], strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _cubic_interpolate(point_a: _LineSearchPoint, point_b: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic interpolating two points, clamped away from both endpoints."""
    left, right = sorted([point_a, point_b], key=lambda point: point.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0.0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.length - width * min(max(fraction, 0.1), 0.9)


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Return a point along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high, n_attempts = start, None, 0
    while n_attempts < _TRIES:
        loss, gradient = objective(weights + step_size * direction)
        point = _LineSearchPoint(step_size, loss, gradient @ direction, gradient)
        was_bracketed = high is not None
        if loss > start.loss + _DECREASE * step_size * start.slope or loss >= low.loss:
            high = point
        elif abs(point.slope) <= _FLATTENING * abs(start.slope):
            return point
        elif point.slope * (high.length - low.length if high else 1) >= 0:
            low, high = point, low
        else:
            low = point
        n_attempts = 0 if high and not was_bracketed else n_attempts + 1
        step_size = _cubic_interpolate(low, high) if high else step_size * _GROWTH
    return None


def minimize(
    objective: Objective, weights: np.ndarray, max_steps: int, tolerance: float
) -> tuple[np.ndarray, int]:
    """Minimize ``objective`` starting from ``weights``, and return the final weights and the iteration count.

    Stops early if the gradient norm or recent loss improvement is within ``tolerance`` times the loss, or if the line
    search fails even with the history reset.
    """
    loss, gradient = objective(weights)
    losses, history, n_steps = [loss], [], 0
    while n_steps < max_steps and np.linalg.norm(gradient) > max(
        tolerance * abs(loss), _MIN_GRADIENT
    ):
        direction = _lbfgs_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        point = _line_search(
            objective,
            weights,
            direction,
            start,
            1.0 if n_steps else 1 / np.linalg.norm(direction),
        )
        if point is None:
            if not history:
                break
            history = []
            continue
        step = point.length * direction
        history = [(step, point.gradient - gradient), *history][:_REMEMBERED_STEPS]
        weights = weights + step
        loss = point.loss
        gradient = point.gradient
        n_steps = n_steps + 1
        losses.append(loss)
        if n_steps >= _COMPARED_LOSSES and losses[
            -_COMPARED_LOSSES
        ] - loss <= tolerance * abs(losses[0]):
            break
    return weights, n_steps
