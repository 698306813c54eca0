"""Overview, channel and video reports over the star schema."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.reports import channels, overview, rows, videos
from viewtide.reports.rows import read_report_rows
from viewtide.schemas import COUNTERS
from viewtide.settings import CONTROL_TOPIC, CUTOFF, TOPICS
from viewtide.sources.tables import read_star_schema

STUDIED_TOPICS = tuple(topic for topic in TOPICS if topic != CONTROL_TOPIC)


def _select_derived_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    catalog = read_star_schema(spark, data_dir).catalog
    return rows.with_derived_columns(catalog).select("video_id", *columns)


def derive_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each video's publication year and date in UTC."""
    return _select_derived_columns(
        spark, data_dir, "published_at", "pub_year", "pub_date"
    )


def label_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each video as published before or after the cutoff."""
    return _select_derived_columns(spark, data_dir, "published_at", "period")


def derive_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each video's duration in minutes, rounded to one decimal place."""
    return _select_derived_columns(spark, data_dir, "duration_sec", "duration_min")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each video."""
    return read_star_schema(spark, data_dir).latest()


def video_wide(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the wide analysis table: one row per video and topic, with the latest counters."""
    return read_report_rows(spark, data_dir, cutoff).select(*rows.WIDE_COLUMNS)


def filter_topics(
    spark: SparkSession, data_dir: str, topics: Collection[str] | None = STUDIED_TOPICS
) -> DataFrame:
    """Filter the analysis table to the given topics, by default all but the control topic."""
    return rows.filter_by_topics(video_wide(spark, data_dir), topics)


def filter_channel(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Filter the analysis table to one channel, by default the one with the most videos."""
    return channels.drilldown(video_wide(spark, data_dir), channel)


def distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct topics available as report filters."""
    return overview.distinct_topics(read_report_rows(spark, data_dir))


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct channels available as report filters."""
    return channels.distinct_channels(read_report_rows(spark, data_dir))


def overview_kpis(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute overview KPIs: videos, channels, and publications before and after the cutoff."""
    return overview.kpis(read_report_rows(spark, data_dir, cutoff))


def volume_by_topic_period(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Count videos per topic before and after the cutoff. This is the primary report."""
    return overview.volume_by_topic_period(read_report_rows(spark, data_dir, cutoff))


def volume_by_year_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per year and topic."""
    return overview.volume_by_year_topic(read_report_rows(spark, data_dir))


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of all publications."""
    return overview.topic_share(read_report_rows(spark, data_dir))


def median_views_by_topic_period(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute median views per topic before and after the cutoff."""
    return overview.median_views_by_topic_period(
        read_report_rows(spark, data_dir, cutoff)
    )


def total_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum view counts per snapshot date."""
    return overview.total_views_by_day(read_star_schema(spark, data_dir).facts)


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video count, total and median views, and median duration per channel."""
    return channels.stats(read_report_rows(spark, data_dir))


def channel_kpis(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Compute the KPIs of one channel, by default the one with the most videos."""
    return channels.stats(filter_channel(spark, data_dir, channel))


def top_channels(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top channels by video count."""
    return channels.top_channels(read_report_rows(spark, data_dir), limit)


def channel_drilldown(
    spark: SparkSession,
    data_dir: str,
    topics: Collection[str] | None = STUDIED_TOPICS,
    channel: str | None = None,
) -> DataFrame:
    """Return one channel's videos for the given topics.

    Defaults to the channel with the most videos in those topics.
    """
    channel_df = channels.drilldown(filter_topics(spark, data_dir, topics), channel)
    return channel_df.select(
        "video_id", "topic", "channel_title", "title", "published_at", *COUNTERS
    )


def channel_topic_mix(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Compute the topic distribution per channel, optionally filtered to one channel."""
    return channels.topic_mix(
        rows.filter_by_channel(read_report_rows(spark, data_dir), channel)
    )


def channel_volume_by_year(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Count publications per channel and year, optionally filtered to one channel."""
    return channels.volume_by_year(
        rows.filter_by_channel(read_report_rows(spark, data_dir), channel)
    )


def channel_top_videos(
    spark: SparkSession, data_dir: str, channel: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the most viewed videos per channel, optionally filtered to one channel."""
    return channels.top_videos(
        rows.filter_by_channel(read_report_rows(spark, data_dir), channel), limit
    )


def titles_by_views(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    """Rank titles by latest view count, optionally filtered to one channel."""
    return videos.titles_by_views(
        rows.filter_by_channel(read_report_rows(spark, data_dir), channel)
    )


def video_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps each title to one video and its metrics."""
    return videos.build_video_cards(read_report_rows(spark, data_dir))


def video_card(
    spark: SparkSession,
    data_dir: str,
    title: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Return the metrics for one title, by default the most viewed one."""
    return videos.card(
        rows.filter_by_channel(read_report_rows(spark, data_dir), channel), title
    )


def video_history(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return the counter history of one video, by default the most viewed one."""
    star = read_star_schema(spark, data_dir)
    if video_id is None:
        return videos.history(
            star.facts, videos.get_most_viewed_value(rows.report_rows(star), "video_id")
        )
    return videos.history(star.facts, video_id)


def video_history_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all counter histories to long format, with one series per video and metric."""
    return videos.unpivot_history(read_star_schema(spark, data_dir).facts)


def trend_ready_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the videos that have enough snapshots to show a trend."""
    star = read_star_schema(spark, data_dir)
    return videos.trend_readiness(star.catalog, star.facts)
