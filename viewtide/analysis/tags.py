"""Tag-based topic analysis. Tags are trimmed, lowercased and deduplicated per video."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import period_counts
from viewtide.functions.text import clean_tags
from viewtide.operators.components import with_connected_components
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import top_n_per_group
from viewtide.operators.similarity import find_connectivity_edges
from viewtide.session import checkpoint, work_table
from viewtide.settings import TOPICS


def explode_tags(videos: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per normalized ``tag``."""
    return videos.withColumn("tag", F.explode(clean_tags(F.col("tags")))).drop("tags")


def rising_tags(df: DataFrame, limit: int = 25, min_videos: int = 3) -> DataFrame:
    """Return the fastest-growing tags per topic after the cutoff.

    Add-one smoothing on both counts dampens the growth ratio of new tags.
    """
    growth = (
        explode_tags(df)
        .groupBy("topic", "tag")
        .agg(*period_counts())
        .where(F.col("n_before") + F.col("n_after") >= min_videos)
        .withColumn("growth", (F.col("n_after") + 1) / (F.col("n_before") + 1))
    )
    top_tags = top_n_per_group(growth, ["topic"], [F.desc("growth"), "tag"], limit)
    return top_tags.select("topic", "place", "tag", "n_before", "n_after", "growth")


def cluster_tags(
    catalog: DataFrame, min_jaccard: Fraction = Fraction(1, 10), min_videos: int = 2
) -> DataFrame:
    """Assign each tag a ``family``: its connected component in the tag co-occurrence graph.

    Channels reuse tag lists, so videos with identical tags are first grouped into one weighted row.
    """
    tag_lists = catalog.groupBy(
        F.sort_array(clean_tags(F.col("tags"))).alias("tags")
    ).agg(F.min("video_id").alias("video_id"), F.count("*").alias("videos"))
    video_tags = checkpoint(
        tag_lists.select(F.explode("tags").alias("tag"), "video_id", "videos")
    )
    tag_counts = video_tags.groupBy("tag").agg(F.sum("videos").alias("videos"))
    edges = find_connectivity_edges(video_tags, min_jaccard, min_videos)
    return with_connected_components(tag_counts, "tag", edges, "family", "family_size")


def propagate_topics(
    catalog: DataFrame,
    links: DataFrame,
    iterations: int = 10,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Compute topic scores for unlabeled videos by label propagation through their tags.

    A labeled video has a fixed score of 1, split evenly among its topics. Each iteration assigns
    every tag the mean score of its videos, then every unlabeled video the mean score of its tags.
    Labeled videos contribute a constant to each tag, so their scores are aggregated once and the
    iterations process only unlabeled videos.
    """
    if iterations < 1:
        raise ValueError("Propagation needs at least one step")
    score_cols = [f"score_{i}" for i in range(len(topics))]
    labels = (
        links.where(F.col("topic").isin(*topics))
        .groupBy("video_id")
        .agg(F.collect_set("topic").alias("topics"))
    )
    videos = catalog.select("video_id", "tags").join(labels, "video_id", "left")
    video_tags = checkpoint(explode_tags(videos))
    unlabeled = work_table(video_tags.where(F.col("topics").isNull()).drop("topics"))
    weights = [
        F.array_contains("topics", topic).cast("int") / F.size("topics")
        for topic in topics
    ]
    seed_scores = work_table(
        video_tags.groupBy("tag")
        .agg(
            F.count("*").alias("videos"),
            F.count("topics").alias("linked"),
            *[
                F.coalesce(F.sum(w), F.lit(0.0)).alias(c)
                for c, w in zip(score_cols, weights)
            ],
        )
        .where(F.col("linked") < F.col("videos"))
    )

    contributions = [seed_scores]
    for _ in range(iterations):
        tag_scores = work_table(
            union_by_name(contributions)
            .groupBy("tag")
            .agg(*[(F.sum(c) / F.sum("videos")).alias(c) for c in score_cols])
        )
        video_scores = (
            unlabeled.join(tag_scores, "tag")
            .groupBy("video_id")
            .agg(
                F.collect_list("tag").alias("tags"),
                *[F.avg(c).alias(c) for c in score_cols],
            )
        )
        contributions = [
            seed_scores,
            video_scores.select(F.explode("tags").alias("tag"), *score_cols),
        ]
    scores_by_topic = F.map_from_arrays(F.lit(list(topics)), F.array(*score_cols))
    return video_scores.select(
        "video_id", F.explode(scores_by_topic).alias("topic", "score")
    )
