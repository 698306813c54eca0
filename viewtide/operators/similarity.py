"""An exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Counting overlaps directly would pair all sets that contain an element, which is quadratic in the
highest element frequency. Instead, elements are ordered from rare to common. Sufficiently similar
sets must overlap in their rarer elements, their *prefixes*, so only those are joined, and the
suffixes are checked only for undecided candidate pairs. Identical sets are deduplicated first.
Sets are stored as one row per element throughout, so they may be of any size.

When many sets are alike, even the similar pairs are too numerous. If only connected components
are needed, :func:`find_connectivity_edges` first links each set to a few MinHash candidates, and
then compares only sets that are still in different components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.components import with_connected_components
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import (
    apply_ordered_by_key,
    top_n_per_group,
    with_running_total,
)
from viewtide.session import checkpoint, get_shuffle_partitions, work_table

COMMON_FIRST = ("rarity", "element")
# Sets containing the same element are joined in blocks of about this size, spread across tasks.
HOLDERS_PER_BLOCK = 500
# Sets with an element more frequent than this are first linked by MinHash, with DRAWS permutations.
CROWDED_HOLDERS = 64
DRAWS = 3


def find_connectivity_edges(
    members_df: DataFrame, min_jaccard: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Return similarity edges with the same connected components as :func:`find_similarity_edges`."""
    members_df = members_df.toDF("set", "element", "weight")
    minhash_edges_df = work_table(
        _find_minhash_edges(members_df, min_jaccard, min_overlap)
    )
    groups_df = with_connected_components(
        members_df.select("set").distinct(), "set", minhash_edges_df, "group", "_size"
    )
    return union_by_name(
        [
            minhash_edges_df,
            find_similarity_edges(
                members_df, min_jaccard, min_overlap, groups_df.drop("_size")
            ),
        ]
    )


def find_similarity_edges(
    members_df: DataFrame,
    min_jaccard: Fraction,
    min_overlap: int = 1,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` between similar sets, given rows of (set, element, weight).

    An element counts ``weight`` times in every set that contains it, so it can represent many
    equivalent elements. Sets are similar if they share at least ``min_overlap`` elements and reach
    ``min_jaccard``. Identical sets are represented by the lowest id, and the others each get one
    edge to it. This preserves the connected components without listing every pair of duplicates.

    If ``groups_df`` of (set, group) is given, the search skips pairs within the same group.
    """
    members_df = members_df.toDF("set", "element", "weight")
    sets_df = checkpoint(_with_representatives(members_df, min_overlap))
    duplicate_edges_df = (
        sets_df.where(F.col("set") != F.col("stand_in"))
        .select("stand_in", "set")
        .toDF("a", "b")
    )
    representatives_df = sets_df.where(F.col("set") == F.col("stand_in")).select(
        "set", "size"
    )
    if groups_df is None:
        representatives_df = representatives_df.withColumn("group", F.col("set"))
    else:
        representatives_df = representatives_df.join(groups_df, "set")
    ranked_df = checkpoint(_rank_elements(members_df.join(representatives_df, "set")))

    def get_overlap_threshold(size: Column, ratio: Fraction) -> Column:
        return F.greatest(
            F.ceil(size * ratio.numerator / ratio.denominator), F.lit(min_overlap)
        )

    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller_df = _build_join_side(
        ranked_df, "a", get_overlap_threshold(2 * F.col("size"), overlap_ratio) - 1
    )
    larger_df = _build_join_side(
        ranked_df, "b", get_overlap_threshold(F.col("size"), min_jaccard) - 1
    )
    required_overlap = get_overlap_threshold(
        F.col("size_a") + F.col("size_b"), overlap_ratio
    )
    candidates_df = checkpoint(
        _find_candidate_pairs(smaller_df, larger_df, required_overlap)
    )

    is_similar = F.col("shared") >= F.col("needed")
    full_overlap_df = (
        candidates_df.where(~is_similar)
        .join(smaller_df, "a")
        .where(F.col("left_a") < F.col("left_after_shared"))
        .join(larger_df, ["b", "element"], "left_semi")
        .groupBy("a", "b", "needed")
        .agg((F.max("shared") + F.sum("weight")).alias("shared"))
    )
    return union_by_name(
        [
            duplicate_edges_df,
            union_by_name([candidates_df, full_overlap_df])
            .where(is_similar)
            .select("a", "b"),
        ]
    )


def _find_minhash_edges(
    members_df: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Return at most two verified edges per set and permutation, at a cost linear in the input.

    Each ``draw`` is a random permutation of the elements. Sets with the same leading elements tend
    to be similar, so each is compared with one set sharing its first element and one sharing its
    first two.
    """
    frequent_elements_df = (
        members_df.groupBy("element").count().where(F.col("count") > CROWDED_HOLDERS)
    )
    sizes_df = (
        skew_aware_join(members_df, frequent_elements_df, ["element"], "left")
        .groupBy("set")
        .agg(F.sum("weight").alias("size"), F.count("count").alias("crowded"))
        .where((F.col("crowded") > 0) & (F.col("size") >= min_overlap))
    )
    eligible_df = work_table(
        skew_aware_join(members_df, sizes_df.drop("crowded"), ["set"])
    )
    permutations_df = eligible_df.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(DRAWS)))
    )
    signature = F.sort_array(F.collect_list(F.struct("place", "element")))["element"]
    signatures_df = work_table(
        top_n_per_group(
            permutations_df, ["set", "draw"], [F.xxhash64("draw", "element")], 2
        )
        .groupBy("set", "draw", "size")
        .agg(signature.alias("start"))
        .withColumn("start", F.explode(F.array(F.slice("start", 1, 1), "start")))
    )
    candidate = F.min_by(F.struct("set", "size"), F.xxhash64("draw", "set")).alias(
        "partner"
    )
    union_size = F.col("sizes") - F.col("shared")
    return (
        skew_aware_join(
            signatures_df,
            signatures_df.groupBy("draw", "start").agg(candidate),
            ["draw", "start"],
        )
        .selectExpr("set", "partner.set AS b", "size + partner.size AS sizes")
        .where(F.col("set") != F.col("b"))
        .distinct()
        .join(eligible_df, "set")
        .join(
            eligible_df.select(F.col("set").alias("b"), "element"),
            ["b", "element"],
            "left_semi",
        )
        .groupBy(F.col("set").alias("a"), "b", "sizes")
        .agg(F.sum("weight").alias("shared"))
        .where(F.col("shared") >= min_overlap)
        .where(
            F.col("shared") * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("a", "b")
    )


def _with_representatives(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return sets of at least ``min_size``, with their ``size`` and the lowest identical set's id.

    Equality is determined by size and an order-independent 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2)]
    sets_df = (
        members_df.groupBy("set")
        .agg(F.sum("weight").alias("size"), F.struct(*hashes).alias("fingerprint"))
        .where(F.col("size") >= min_size)
    )
    representatives_df = sets_df.groupBy("size", "fingerprint").agg(
        F.min("set").alias("stand_in")
    )
    return skew_aware_join(sets_df, representatives_df, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _rank_elements(members_df: DataFrame) -> DataFrame:
    """Return members whose element spans multiple groups, with the weight after each as ``left``.

    An element's ``main`` group is the one with the most sets containing it.
    """

    def with_remaining_weight(df: DataFrame) -> DataFrame:
        cumulative_df = with_running_total(
            df, ["set"], COMMON_FIRST, F.col("weight"), "left"
        )
        return cumulative_df.withColumn("left", F.col("left") - F.col("weight"))

    element_stats_df = (
        members_df.groupBy("element", "group")
        .count()
        .groupBy("element")
        .agg(
            (-F.sum("count")).alias("rarity"),
            F.max(F.struct("count", "group")).alias("main"),
        )
        .where(F.col("main.count") < -F.col("rarity"))
    )
    cross_group_df = checkpoint(
        skew_aware_join(members_df, element_stats_df, ["element"])
    )
    return apply_ordered_by_key(
        cross_group_df, "set", COMMON_FIRST, with_remaining_weight
    )


def _build_join_side(
    ranked_df: DataFrame, name: str, suffix_weight: Column
) -> DataFrame:
    """Build one side of the self-join. A set's last ``suffix_weight`` alone cannot yield a match."""
    set_counts = {
        "main": F.col("main.count"),
        "other": -F.col("rarity") - F.col("main.count"),
    }
    return ranked_df.select(
        "element",
        "weight",
        *[
            F.ceil(n / HOLDERS_PER_BLOCK).alias(f"{kind}_blocks")
            for kind, n in set_counts.items()
        ],
        (F.col("group") == F.col("main.group")).alias("in_main"),
        F.col("group").alias(f"group_{name}"),
        F.col("set").alias(name),
        F.col("size").alias(f"size_{name}"),
        F.col("left").alias(f"left_{name}"),
        suffix_weight.alias(f"suffix_{name}"),
        (F.col("left") + F.col("weight") > suffix_weight).alias(f"in_prefix_{name}"),
    )


def _find_candidate_pairs(
    smaller_df: DataFrame, larger_df: DataFrame, required_overlap: Column
) -> DataFrame:
    """Return the pairs that may reach ``required_overlap``, with their prefix overlap as ``shared``.

    An element's main group uses block ids <= 0 and the other groups use ids >= 1. Sets in the main
    group probe only the latter, so pairs within the main group are never generated.
    """
    max_remaining_overlap = F.least(
        F.greatest("suffix_a", "suffix_b"), "left_after_shared"
    )
    main_block, other_block = (
        F.pmod(F.xxhash64("b"), f"{kind}_blocks") for kind in ("main", "other")
    )
    block_id = F.when(F.col("in_main"), -main_block).otherwise(other_block + 1)
    first_block = F.when(F.col("in_main"), 1).otherwise(1 - F.col("main_blocks"))
    blocked_df = larger_df.withColumn("block", block_id)
    join_keys = ["element", "weight", "block"]
    return (
        smaller_df.where("in_prefix_a")
        .withColumn("block", F.explode(F.sequence(first_block, "other_blocks")))
        # Pin the partition count, since the input size underestimates the size of this join.
        .repartition(get_shuffle_partitions(smaller_df.sparkSession), *join_keys)
        .join(blocked_df.where("in_prefix_b"), join_keys)
        .where(F.col("group_a") != F.col("group_b"))
        .where(
            (F.struct("size_a", "a") < F.struct("size_b", "b"))
            & (F.col("size_a") >= required_overlap)
        )
        .groupBy("a", "b", "suffix_a", "suffix_b", required_overlap.alias("needed"))
        .agg(
            F.sum("weight").alias("shared"), F.min("left_a").alias("left_after_shared")
        )
        .where(F.col("shared") + max_remaining_overlap >= F.col("needed"))
        .drop("suffix_a", "suffix_b")
    )
