"""Upsert and insert-if-absent, implemented as joins on arbitrary key columns.

Results are equivalent to applying the source rows one at a time, sorted by ``order_by``, which
must break all ties between distinct rows of a key. Duplicate keys are reduced with aggregates,
so partial aggregation shrinks a hot key before the shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with all its columns."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with all its columns."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # Individual numeric and date columns allow hash aggregation; a struct forces a sort.
        return df.groupBy(*keys).agg(
            *[agg_fn(column, *order_by).alias(column) for column in value_cols]
        )
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")


def get_rows_to_insert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first source row for each key that is not in the target (insert-if-absent)."""
    return first_per_key(source_df, keys, order_by).join(
        target_df.select(*keys), list(keys), "left_anti"
    )


def get_upserted_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    refreshed: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the upserted row for each source key, with ``was_stored`` flagging existing keys.

    The ``refreshed`` columns take the last source value, even if null. The other columns keep the
    target value, even if null, or take the first source value for a new key. ``extra_aggs`` are
    additional aggregates over each key's source rows. When the source is small, the target is
    filtered without being shuffled.
    """
    keys = list(keys)
    insert_only_values = F.struct(
        *[column for column in target_df.columns if column not in {*keys, *refreshed}]
    )
    sort_key = F.struct(*order_by)
    changes_df = source_df.groupBy(*keys).agg(
        F.min_by(insert_only_values, sort_key).alias("_first"),
        F.max_by(F.struct(*refreshed), sort_key).alias("_last"),
        *extra_aggs,
    )
    matched_df = target_df.join(source_df.select(*keys).distinct(), keys, "left_semi")
    return (
        changes_df.join(
            matched_df.select(*keys, insert_only_values.alias("_stored")), keys, "left"
        )
        .withColumn("was_stored", F.col("_stored").isNotNull())
        .withColumn("_first", F.coalesce("_stored", "_first"))
        .select("*", "_first.*", "_last.*")
        .drop("_stored", "_first", "_last")
    )
