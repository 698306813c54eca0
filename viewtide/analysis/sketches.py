"""Single-pass, bounded-memory aggregates, mostly approximated with mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.analysis.history import WEEK, with_views
from viewtide.functions.dates import date_range
from viewtide.functions.text import clean_tags, is_filled
from viewtide.session import work_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 % in at most 16 KB.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TOTAL_LABEL = "*"


def _distinct_sketch(value: Column, condition: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(value)), HLL_LG_CONFIG_K)


def _estimate_distinct(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def overview_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per topic and period, with totals labeled ``*``.

    Totals are computed by merging the per-group sketches, so each row is sketched only once.
    """
    video = F.col("video_id")
    channel = F.col("channel_title")
    return (
        df.groupBy("topic", "period")
        .agg(
            F.count("*").alias("n"),
            _distinct_sketch(video, video.isNotNull()).alias("videos"),
            _distinct_sketch(channel, channel.isNotNull()).alias("channels"),
        )
        .cube("topic", "period")
        .agg(
            F.sum("n").alias("n"),
            _estimate_distinct("videos").alias("videos"),
            _estimate_distinct("channels").alias("channels"),
        )
        .fillna(TOTAL_LABEL, ["topic", "period"])
    )


def view_quantiles(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of view counts per snapshot date and topic."""
    quantiles = F.percentile_approx(
        "view_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_views(facts)
        .join(links, "video_id")
        .groupBy("snapshot_date", "topic")
        .agg(
            F.count("*").alias("n"),
            *[quantiles[i].alias(q) for i, q in enumerate(QUANTILES)]
        )
    )


def daily_reach_sketches(items: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the video and channel IDs for each snapshot date."""
    video = F.col("id")
    channel = F.col("snippet.channelId")
    return items.groupBy("snapshot_date").agg(
        _distinct_sketch(video, is_filled(video)).alias("videos"),
        _distinct_sketch(channel, is_filled(channel)).alias("channels"),
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels over a trailing 7-day window from daily sketches."""
    day = F.col("day")
    is_last_day = day == F.col("snapshot_date")
    return (
        daily_sketches.withColumnRenamed("snapshot_date", "day")
        .withColumn(
            "snapshot_date", F.explode(date_range(day, F.date_add(day, WEEK - 1)))
        )
        .groupBy("snapshot_date")
        .agg(
            _estimate_distinct(F.when(is_last_day, F.col("videos"))).alias(
                "videos_day"
            ),
            _estimate_distinct("videos").alias("videos_week"),
            _estimate_distinct("channels").alias("channels_week"),
            F.bool_or(is_last_day).alias("measured"),
        )
        .where("measured")
        .drop("measured")
    )


def frequent_tags(
    catalog: DataFrame, links: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Return tags that appear on at least ``min_support`` of a topic's videos, with exact counts.

    A frequent-items sketch needs memory that grows with the longest tag lists. A hash aggregate
    stays within task memory by spilling to disk, and distributes a large topic across all tasks.
    """
    # Append one null tag per video so that the same aggregation also counts videos per topic.
    tag = F.explode(F.array_append(clean_tags(F.col("tags")), None)).alias("tag")
    topic_tags = (
        catalog.select("video_id", "tags").join(links, "video_id").select("topic", tag)
    )
    counts = work_table(
        topic_tags.groupBy("topic", "tag").agg(F.count("*").alias("videos"))
    )
    totals = counts.where(F.isnull("tag")).select(
        "topic", F.col("videos").alias("topic_videos")
    )
    is_frequent = F.col("videos") / F.col("topic_videos") >= min_support
    return counts.dropna(subset="tag").join(totals, "topic").where(is_frequent)
