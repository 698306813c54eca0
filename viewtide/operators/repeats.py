"""Separate rows with unique keys from potential duplicates, shuffling only the keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size, in 64-bit words, of the Bloom filter of duplicate keys; small enough to broadcast.
# False positives increase as the filter fills up, but there are never false negatives.
MARK_WORDS = 1 << 20


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is guaranteed unique, and potential duplicates.

    The latter include every row of each duplicate key. ``df`` is scanned three times, so pass a
    table rather than an expensive plan.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, MARK_WORDS)
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(key_hash, offset) for offset in (46, 52, 58)),
    )
    duplicate_keys_df = df.groupBy(key).count().where(F.col("count") > 1)
    bloom_filter_df = duplicate_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    is_candidate = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return (
        joined_df.where(~is_candidate).select(*df.columns),
        joined_df.where(is_candidate).select(*df.columns),
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a single-bit mask, selected by the six bits of ``key_hash`` starting at ``offset``."""
    bit_index = F.pmod(F.shiftright(key_hash, offset), 64).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
