"""Greedy maximum coverage, making several exact greedy picks per pass over the data.

A set's marginal gain never increases as other sets are picked (Minoux, 1978). Each pass therefore
computes all gains once and takes the top sets as candidates. Their overlaps are summarized in a
bitmask histogram of at most ``2 ** MAX_CANDIDATES`` rows. Picks are made from the histogram while
they outrank the best non-candidate set, whose initial gain is an upper bound. The next pass then
runs on the remaining uncovered elements.
"""

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from viewtide.operators.joins import skew_aware_join
from viewtide.schemas import DOUBLE, INT, LONG, record
from viewtide.session import checkpoint, create_small_df

MAX_CANDIDATES = 16
PICKS_SCHEMA = record(
    pick_no=INT, set=LONG, added=LONG, covered=LONG, covered_share=DOUBLE
)


def greedy_cover(members_df: DataFrame, limit: int) -> DataFrame:
    """Pick up to ``limit`` sets from distinct (integer set id, element) rows.

    Each pick is the set with the most uncovered elements, with ties broken by lowest id. Stops
    early once all elements are covered.
    """
    uncovered_df = checkpoint(members_df.toDF("set", "element"))
    universe_size = uncovered_df.select("element").distinct().count()
    picks: list[tuple[int, int]] = []

    def is_done() -> bool:
        return len(picks) >= limit or sum(gain for _, gain in picks) == universe_size

    while not is_done():
        picks += islice(_next_guaranteed_picks(uncovered_df), limit - len(picks))
        if not is_done():
            picked_df = uncovered_df.where(
                F.col("set").isin([set_id for set_id, _ in picks])
            )
            covered_df = picked_df.select("element").distinct()
            uncovered_df = checkpoint(
                skew_aware_join(uncovered_df, covered_df, ["element"], "left_anti")
            )

    running_totals = accumulate(gain for _, gain in picks)
    rows = [
        (pick_no, *pick, total, total / universe_size)
        for pick_no, (pick, total) in enumerate(zip(picks, running_totals), start=1)
    ]
    return create_small_df(members_df.sparkSession, rows, PICKS_SCHEMA)


def _next_guaranteed_picks(uncovered_df: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the next (set, gain) greedy picks that one pass can determine, always at least one."""
    top_sets = uncovered_df.groupBy("set").agg(F.count("*").alias("gain"))
    top_sets = top_sets.orderBy(F.desc("gain"), "set").take(MAX_CANDIDATES + 1)
    best_excluded = top_sets.pop() if len(top_sets) > MAX_CANDIDATES else None
    candidate_ids = sorted(row.set for row in top_sets)

    bit_index = (
        F.array_position(F.lit(candidate_ids).cast("array<long>"), F.col("set")) - 1
    )
    histogram_df = (
        uncovered_df.where(F.col("set").isin(candidate_ids))
        .groupBy("element")
        .agg(F.bit_or(F.pow(2, bit_index).cast("long")).alias("mask"))
        .groupBy("mask")
        .count()
    )
    masks, counts = np.array(histogram_df.collect()).T
    membership = (masks[:, None] >> np.arange(len(candidate_ids))) & 1
    while counts.any():
        gains = counts @ membership
        best_idx = int(gains.argmax())
        if best_excluded and not _outranks(
            candidate_ids[best_idx], gains[best_idx], best_excluded
        ):
            return
        yield candidate_ids[best_idx], int(gains[best_idx])
        counts = counts * (1 - membership[:, best_idx])


def _outranks(set_id: int, gain: int, other: Row) -> bool:
    return gain > other.gain or (gain == other.gain and set_id < other.set)
