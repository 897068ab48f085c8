"""Optimisers for small models: gradient descent when steps are cheap, Newton's method when each is a Spark job."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

#: Convergence threshold on the decrease in risk predicted for a full Newton step.
_TOLERANCE = 1e-7


class Risk(NamedTuple):
    """The value, gradient (``slope``) and Hessian (``curvature``) of a risk function at given parameters."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def plus(self, other: Risk, factor: float = 1.0) -> Risk:
        return Risk(
            *(
                term + factor * other_term
                for term, other_term in zip(self, other, strict=True)
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with full-batch Adam (Kingma and Ba, 2015), keeping parameters at or above ``lower_bound``.

    The learning rate decays linearly to zero. Updates are deterministic, so the same sample gives the same model.
    """
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
        params = np.maximum(
            params - learning_rate * (1 - step / (num_steps + 1)) * direction,
            lower_bound,
        )
    return params


def minimise_newton(
    risk_fn: Callable[[np.ndarray], tuple[Risk, ...]], initial_params: np.ndarray
) -> np.ndarray:
    """Minimise a convex risk, or the maximum of two, using Newton's method with backtracking line search."""
    params, risks = initial_params.astype(float), risk_fn(initial_params)
    while True:
        objective, step = max(risk.value for risk in risks), _newton_step(*risks)
        predicted_decrease = objective - max(
            risk.value + risk.slope @ step for risk in risks
        )
        while predicted_decrease > _TOLERANCE:
            risks = risk_fn(params + step)
            if (
                max(risk.value for risk in risks)
                <= objective - 0.01 * predicted_decrease
            ):
                break
            step, predicted_decrease = step / 2, predicted_decrease / 2
        else:
            return params + step
        params = params + step


def _newton_step(first: Risk, second: Risk | None = None) -> np.ndarray:
    """Return the Newton step. For two risks, use the weighting whose step equalises them, or the larger risk alone."""
    if second is None:
        return -np.linalg.solve(
            first.curvature + 1e-9 * np.eye(len(first.slope)), first.slope
        )
    risk_diff = second.plus(first, -1)
    low = 0.0
    high = 1.0
    for _ in range(36):
        weight = (low + high) / 2
        step = _newton_step(first.plus(risk_diff, weight))
        low, high = (
            (weight, high)
            if risk_diff.value + risk_diff.slope @ step > 0
            else (low, weight)
        )
    return step
