"""Shared training utilities for the package's small classifiers: bounded sampling and an optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash of ``key_col``, so the sample is independent of partitioning."""
    return df.orderBy(xxhash64(key_col)).limit(max_rows)


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    lr: float,
    floor: float = -np.inf,
) -> np.ndarray:
    """Minimize a function using Adam with linear learning rate decay, clipping parameters to at least ``floor``."""
    params = x0
    moment1 = np.zeros_like(x0)
    moment2 = np.zeros_like(x0)
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(params - lr * (1 - (step - 1) / n_steps) * direction, floor)
    return params


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(values))`` without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
