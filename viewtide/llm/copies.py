"""Sample weights that make a group of exact or near-duplicate texts count as one in training.

Texts are treated as duplicates if they match on a full band of MinHash values (Broder, 1997).
Identical texts always match. The probability is 97% at 90% shingle overlap and 2% at 50% overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import Columns, annotate, settle
from viewtide.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from viewtide.llm.texts import LETTER_OR_DIGIT, Texts, mix64
from viewtide.operators.joins import skew_aware_join

_SHINGLE_WORDS = 3
_NUM_BANDS = 6
_HASHES_PER_BAND = 8


def with_sketches(docs: DataFrame) -> DataFrame:
    """Add a ``sketch`` column with the MinHash band hashes of each text."""
    return annotate(docs, _compute_sketches, "sketch array<long>")


def with_duplicate_weights(df: DataFrame, *group_cols: str) -> DataFrame:
    """Replace ``sketch`` with ``weight``, the inverse size of the row's largest LSH bucket.

    No rows are dropped. Exact duplicates have a total weight of 1, and near-duplicates weigh more
    the more they differ. Rows that differ in ``group_cols`` are never treated as duplicates.
    ``df`` is scanned several times.
    """
    keyed = df.withColumn("sketch_key", F.xxhash64("sketch", *group_cols))
    sketch_counts = keyed.groupBy("sketch_key", "sketch", *group_cols).count()
    band = F.explode(
        F.transform(
            "sketch", lambda band_hash, i: F.xxhash64(band_hash, i, *group_cols)
        )
    )
    bands = sketch_counts.select("sketch_key", "count", band.alias("band"))
    shared_buckets = settle(
        bands.groupBy("band").agg(F.sum("count").alias("size")).where("size > 1")
    )
    bucket_sizes = skew_aware_join(bands, shared_buckets, ["band"], "inner")
    weights = settle(
        bucket_sizes.groupBy("sketch_key").agg((1 / F.max("size")).alias("weight"))
    )
    weighted = skew_aware_join(keyed, weights, ["sketch_key"], "left")
    return weighted.fillna(1.0, "weight").drop("sketch", "sketch_key")


def _compute_sketches(texts: pa.Array) -> Columns:
    words = Texts.of(texts).lower().words(LETTER_OR_DIGIT)
    counts, hashes = words.counts(), words.hashes()
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    shingles = np.zeros(len(hashes), np.uint64)
    for _ in range(_SHINGLE_WORDS):
        previous = np.roll(shingles, 1)
        previous[starts] = 0
        shingles = mix64(previous + hashes)
    # Skip the partial shingles at the start of each text. A text shorter than a shingle counts as one.
    n_skipped = np.clip(counts - 1, 0, _SHINGLE_WORDS - 1)
    shingles = shingles[concat_ranges(0, counts) >= np.repeat(n_skipped, counts)]
    starts = lengths_to_offsets(counts - n_skipped)[:-1][counts > 0]
    factors = (
        mix64(np.arange(1, _NUM_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    )
    minhashes = np.zeros((len(factors), len(texts)), np.uint64)
    minhashes[:, counts > 0] = [
        np.minimum.reduceat(shingles * factor, starts) for factor in factors
    ]
    bands = (
        minhashes.reshape(_NUM_BANDS, _HASHES_PER_BAND, len(texts))
        .sum(axis=1)
        .view(np.int64)
    )
    return {
        "sketch": to_list_array(
            bands.T.flatten(), _NUM_BANDS * np.arange(len(texts) + 1)
        )
    }
