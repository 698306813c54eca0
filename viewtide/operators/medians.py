"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory, which fails for
the few very large groups in a report by topic, and for one dominant channel. Here a histogram
locates the one or two slices that contain each group's median, and only those are sorted. A slice
with very many distinct values is split further into equal-width ranges, sorted independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.ordering import SLICE, log_bucket
from viewtide.session import estimate_input_bytes

VALUES_PER_PART = 100_000
# Below this input size a single task can sort any slice, so the plan skips slice splitting.
SMALL_INPUT_BYTES = 64 << 20


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    weight: Column | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's size ``n``, plus ``median_<name>`` and ``max_<name>`` for each measure.

    Medians ignore nulls, average the two middle values and are null if there are no values. Each
    row counts ``weight`` times, which must be positive. Keys must not be null.

    ``totals`` maps names to integer columns to sum per group, unweighted and defaulting to 0.
    They are aggregated in the histogram as null-valued series, so they need no extra pass.
    """
    series_keys, totals = [*keys, "_measure"], totals or {}
    entries = [
        (value, F.lit(1) if weight is None else weight) for value in measures.values()
    ]
    entries += [(F.lit(None), amount) for amount in totals.values()]
    counts = (
        df.select(*keys, _unpivot_measures(entries))
        .groupBy(*series_keys, "_value")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_present", F.when(F.col("_value").isNull(), 0).otherwise(F.col("_rows"))
        )
        .withColumn(SLICE, F.coalesce(log_bucket(F.col("_value")), F.lit(0)))
    )
    partition_keys = [*series_keys, SLICE]
    candidates_df = counts.join(
        _find_median_slices(counts, series_keys), partition_keys
    )
    if estimate_input_bytes(df) > SMALL_INPUT_BYTES:
        candidates_df = _split_large_slices(candidates_df, partition_keys)
        partition_keys = [*partition_keys, "_part"]
    window = Window.partitionBy(*partition_keys).orderBy("_value")
    ranked_df = candidates_df.withColumn(
        "_rank", F.col("_below") + F.sum("_present").over(window)
    )

    def get_series_size(index: int) -> Column:
        return F.max(F.when(F.col("_measure") == index, F.col("_size")))

    aggs = [get_series_size(0).alias("n")]
    for index, name in enumerate(measures):
        is_measure = F.col("_measure") == index
        low, high = (
            F.min(
                F.when(
                    is_measure & (F.col("_rank") >= F.col(rank_col)), F.col("_value")
                )
            )
            for rank_col in ("_low_rank", "_high_rank")
        )
        aggs.append(((low + high) / 2).alias(f"median_{name}"))
        aggs.append(F.max(F.when(is_measure, F.col("_max"))).alias(f"max_{name}"))
    for index, name in enumerate(totals, len(measures)):
        aggs.append(F.coalesce(get_series_size(index), F.lit(0)).alias(name))
    return ranked_df.groupBy(*keys).agg(*aggs)


def _unpivot_measures(entries: Sequence[tuple[Column, Column]]) -> Column:
    """Generate one row per (value, amount) pair, with the pair's index as ``_measure``."""
    stack_args = []
    for index, (value, amount) in enumerate(entries):
        stack_args += [F.lit(index), value.cast("double"), amount.cast("long")]
    return F.stack(F.lit(len(entries)), *stack_args).alias(
        "_measure", "_value", "_rows"
    )


def _split_large_slices(df: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Split large slices into ``_part`` ranges, adding preceding parts' counts to ``_below``."""
    needs_split = F.col("_parts") > 1
    scaled_value = (F.col("_value") - F.col("_least")) / (
        F.col("_most") - F.col("_least")
    )
    split_df = df.withColumn(
        "_part", F.when(needs_split, F.floor(scaled_value * F.col("_parts")))
    )
    cumulative_count = F.sum("_offset").over(
        Window.partitionBy(*slice_keys).orderBy("_part")
    )
    offsets_df = (
        split_df.where(needs_split)
        .groupBy(*slice_keys, "_part")
        .agg(F.sum("_present").alias("_offset"))
        .withColumn("_offset", cumulative_count - F.col("_offset"))
    )
    # Usually no slice is split, in which case adaptive query execution eliminates this join.
    count_below = F.col("_below") + F.coalesce("_offset", F.lit(0))
    return split_df.join(offsets_df, [*slice_keys, "_part"], "left").withColumn(
        "_below", count_below
    )


def _find_median_slices(counts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the slices containing each series' median ranks, with the value count below each."""
    series_window = Window.partitionBy(*series_keys)
    non_null_count = F.sum("_present").over(series_window)
    cumulative_count = F.sum("_present").over(series_window.orderBy(SLICE))
    histogram_df = counts.groupBy(*series_keys, SLICE).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_present").alias("_present"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_most"),
        F.ceil(F.count("_value") / VALUES_PER_PART).alias("_parts"),
    )
    return histogram_df.select(
        *series_keys,
        *[SLICE, "_least", "_most", "_parts"],
        (cumulative_count - F.col("_present")).alias("_below"),
        cumulative_count.alias("_reached"),
        F.ceil(non_null_count / 2).alias("_low_rank"),
        (F.floor(non_null_count / 2) + 1).alias("_high_rank"),
        F.sum("_rows").over(series_window).alias("_size"),
        F.max("_most").over(series_window).alias("_max"),
    ).where(
        (F.col("_below") < F.col("_high_rank"))
        & (F.col("_reached") >= F.col("_low_rank"))
    )
