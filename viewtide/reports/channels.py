"""Channel reports. ``df`` holds report rows; rows with a null channel title are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.medians import exact_medians
from viewtide.operators.ordering import top_n, top_n_per_group
from viewtide.reports.rows import filter_by_channel, opens_video, drop_null_channels
from viewtide.reports.videos import most_viewed_order
from viewtide.schemas import COUNTERS


def distinct_channels(df: DataFrame) -> DataFrame:
    """Return the distinct channel titles, sorted."""
    return (
        drop_null_channels(df)
        .select("channel_title")
        .distinct()
        .orderBy("channel_title")
    )


def stats(df: DataFrame) -> DataFrame:
    """Compute video count, total and median views, and median duration in minutes per channel."""
    measures = {"views": F.col("view_count"), "duration_min": F.col("duration_min")}
    totals = {"videos": F.col("opens_video"), "total_views": F.col("view_count")}
    flagged_df = drop_null_channels(df).withColumn("opens_video", opens_video())
    stats_df = exact_medians(flagged_df, ["channel_title"], measures, totals=totals)
    return stats_df.select(
        "channel_title", *totals, "median_views", "median_duration_min"
    )


def top_channels(df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top channels by video count. Medians are computed only for these channels."""
    top_channels_df = _get_top_channels(df, limit)
    joined_df = df.join(F.broadcast(top_channels_df), "channel_title")
    keys = ["place", "channel_title", "videos", "total_views"]
    medians = exact_medians(joined_df, keys, {"views": F.col("view_count")})
    return medians.select(*keys, "median_views").orderBy("place").limit(limit)


def drilldown(df: DataFrame, channel: str | None = None) -> DataFrame:
    """Filter to one channel, by default the one with the most videos."""
    if channel is not None:
        return filter_by_channel(df, channel)
    return df.where(
        F.col("channel_title")
        == _get_top_channels(df, 1).select("channel_title").scalar()
    )


def topic_mix(df: DataFrame) -> DataFrame:
    """Compute each topic's row count and share within each channel."""
    counts = (
        drop_null_channels(df)
        .groupBy("channel_title", "topic")
        .agg(F.count("*").alias("n"))
    )
    channel_total = F.sum("n").over(Window.partitionBy("channel_title"))
    return counts.withColumn("share", F.col("n") / channel_total)


def volume_by_year(df: DataFrame) -> DataFrame:
    """Count publications per channel and year. Years with no publications are omitted."""
    return (
        drop_null_channels(df)
        .groupBy("channel_title", "pub_year")
        .agg(F.count("*").alias("n"))
    )


def top_videos(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return each channel's top rows by view count. A video is ranked once per topic."""
    ranked_df = top_n_per_group(
        drop_null_channels(df), ["channel_title"], most_viewed_order(), limit
    )
    return ranked_df.select(
        "channel_title",
        "place",
        "video_id",
        "title",
        "topic",
        "published_at",
        *COUNTERS
    )


def _aggregate_channel_totals(df: DataFrame) -> DataFrame:
    return (
        drop_null_channels(df)
        .withColumn("opens_video", opens_video())
        .groupBy("channel_title")
        .agg(
            F.count_if("opens_video").alias("videos"),
            F.coalesce(F.sum("view_count"), F.lit(0)).alias("total_views"),
        )
    )


def _get_top_channels(df: DataFrame, limit: int) -> DataFrame:
    return top_n(
        _aggregate_channel_totals(df), [F.desc("videos"), "channel_title"], limit
    )
