"""Training utilities shared by the small classifiers: bounded sampling and log loss minimisation."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by row hash, so the result is deterministic regardless of partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def minimize_adam(
    params: Sequence[np.ndarray], grad_fn: Callable[[], Sequence], steps: int, lr: float
) -> None:
    """Update ``params`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly towards 0."""
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grad_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
