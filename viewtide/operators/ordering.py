"""Skew-tolerant window operations for groups of any size.

A window function sends each group to a single task. These operators work on *slices* instead:
contiguous ranges of a group in sort order. Windows are evaluated within each slice, and one
summary row per slice propagates the result across slice boundaries.

The ``SLICE`` column holds each row's slice and must be non-decreasing in the group's sort order.
Derive it from the ordering column if that has natural buckets (a week, a page number,
:func:`log_bucket`), or use :func:`with_range_slices` for evenly sized slices. Without that column,
groups are assumed to be small and plain windows are used; :func:`apply_ordered_by_key` chooses
between the two automatically. Group keys and the slice must not be null.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtide.session import checkpoint, get_shuffle_partitions

SLICE = "_slice"
STEPS_PER_E_FOLD = 512

# Sampling fraction for hot key detection, and the minimum row count of a hot key.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_ROWS = 50_000
# Target task size. Larger inputs get more tasks, which keeps memory per task constant.
ROWS_PER_TASK = 250_000

type Order = Sequence[Column | str]


def log_bucket(value: Column) -> Column:
    """Bucket long-tailed numbers in log steps of 0.2%: under 45,000 slices for all 64-bit values."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * STEPS_PER_E_FOLD
    )


def with_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized slices, for any value distribution.

    The range boundaries are sampled, so the result is checkpointed: a retried task must see the
    same boundaries as the other tasks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that alone would overload a shuffle partition or task, at most one per each.

    They are estimated from a sample, so use them to choose a plan, never to decide the output rows.
    """
    counts_df = df.select(key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(key).count()
    avg_partition_rows = counts_df.agg(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    capacity = F.least(avg_partition_rows, F.lit(ROWS_PER_TASK * HOT_KEY_SAMPLE))
    threshold = F.greatest(capacity, F.lit(HOT_KEY_ROWS * HOT_KEY_SAMPLE))
    return [row[key] for row in counts_df.where(F.col("count") > threshold).collect()]


def apply_ordered_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform``, built from this module's operators, to the distinct rows of each key.

    Regular keys need a single shuffle. Only hot keys, if any, incur the cost of slicing.
    """
    hot_key_values = hot_keys(df, key)
    is_hot = F.col(key).isin(hot_key_values)
    result_df = transform(_repartition_by_key(df.where(~is_hot), key).distinct())
    if hot_key_values:
        sliced_df = with_range_slices(df.where(is_hot).distinct(), [key, *order_by])
        result_df = result_df.unionByName(transform(sliced_df).drop(SLICE))
    return result_df


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the row count.

    By default Spark never exceeds its configured partition count and coalesces by compressed size.
    """
    num_partitions = ceil(df.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(key)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, amount: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    running_window = _slice_window(df, keys, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_sum = F.sum(amount).over(running_window)
    if SLICE not in df.columns:
        return df.withColumn(name, running_sum)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys, SLICE)
        .agg(F.sum(amount).alias("_offset"))
        .withColumn("_offset", F.sum("_offset").over(offset_window))
        .where(F.col("_offset").isNotNull())
    )
    total = F.coalesce("_offset", F.lit(0)) + running_sum
    return df.join(offsets_df, [*keys, SLICE], "left").select(
        *df.columns, total.alias(name)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous row's value of ``column`` within each group, or null for the first row."""
    window = _slice_window(df, keys, order_by)
    if SLICE not in df.columns:
        return df.withColumn(name, F.lag(column).over(window))
    previous_slice_df = (
        df.groupBy(*keys, SLICE)
        .agg(F.max_by(column, F.struct(*order_by)).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE))
        )
        .where(F.col("_last").isNotNull())
    )
    is_first_in_slice = F.row_number().over(window) == 1
    previous_value = F.when(is_first_in_slice, F.col("_last")).otherwise(
        F.lag(column).over(window)
    )
    joined_df = df.join(previous_slice_df, [*keys, SLICE], "left")
    return joined_df.select(*df.columns, previous_value.alias(name))


def is_last_in_slice(df: DataFrame, keys: Sequence[str], order_by: Order) -> Column:
    """Return true for the last row of each slice, or of each group if ``df`` is not sliced."""
    return F.lead(F.lit(False), default=True).over(_slice_window(df, keys, order_by))


def _slice_window(df: DataFrame, keys: Sequence[str], order_by: Order) -> WindowSpec:
    slice_cols = [SLICE] if SLICE in df.columns else []
    return Window.partitionBy(*keys, *slice_cols).orderBy(*order_by)


def with_row_number(df: DataFrame, order_by: Order, name: str = "place") -> DataFrame:
    """Add a global 1-based row number by ``order_by`` without moving all rows to one partition."""
    return with_running_total(
        with_range_slices(df, order_by), [], order_by, F.lit(1), name
    ).drop(SLICE)


def top_n(df: DataFrame, order_by: Order, limit: int, name: str = "place") -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered from 1."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, name: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies the limit
    before the shuffle, so a hot group sends only ``limit`` rows per task. Above it Spark does not,
    so each group is first salted into one bucket per shuffle partition and limited per bucket.
    """

    def rank_and_limit(df: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return df.withColumn(name, row_number).where(F.col(name) <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(df, F.pmod(F.xxhash64("*"), get_shuffle_partitions(spark)))
    return rank_and_limit(df)
