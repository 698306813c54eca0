"""Shared classifier training utilities: bounded, deterministic sampling and an Adam optimizer."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default maximum number of rows in each training sample.
SAMPLE_ROWS = 50_000

_HASH_RANGE = 1 << 62


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id``, as a string, maps to ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_sampled_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for all rows, labeling at most ``limit`` IDs.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null and other label values are ignored,
    and multiple labels for the same ID are averaged.
    """
    valid_labels = labels.where(F.col("label").cast("double").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id", "left"
    )


def is_sampled(docs: DataFrame, limit: int) -> Column:
    """Return a predicate that deterministically selects about ``limit`` rows of ``docs``."""
    fraction = min(1.0, limit / max(docs.count(), 1))
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HASH_RANGE)) < int(
        fraction * _HASH_RANGE
    )


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows, in an order that is independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit).toArrow()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, clipping weights at ``lower_bounds``."""
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / num_steps) * update, lower_bounds
        )
    return weights
