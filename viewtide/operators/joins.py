"""Join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, with an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle. An aggregate on the join keys does not, because its final aggregation runs after the
    shuffle, in the same stage as the join. Rebalancing the aggregate, which is the smaller side,
    adds a stage boundary so that AQE can split the partition.
    """
    return skewed_df.join(aggregated_df.hint("rebalance"), list(join_keys), how)
