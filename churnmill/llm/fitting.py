"""Utilities for fitting small models on bounded-size samples."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash, so the sample does not depend on partitioning or row order."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(max_rows)


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear learning rate decay, bounding parameters below by ``floor``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / n_steps) * direction, floor
        )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for logits of any magnitude."""
    return np.exp(-np.logaddexp(0, -logits))
