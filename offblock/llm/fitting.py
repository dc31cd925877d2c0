"""Shared training utilities for small models: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps a parameter vector to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SAMPLE_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``doc_id``, so the result is deterministic under any partitioning.

    Rows are prefiltered so that the data collected in a single task doesn't grow with the number of partitions.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLE_HASH_RANGE))
    fraction = (1.5 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash, *df.columns)
        .limit(size)
    )


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the parameters that minimize a smooth function, using L-BFGS with backtracking line search."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        if _dot(step, next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose results vary with the thread count."""
    return float(np.einsum("i,i->", a, b))
