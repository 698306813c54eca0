"""Report rows: the denormalized analysis table that every report is built on.

The grain is one row per topic link whose video is in the catalog and has at least one snapshot.
A video with two topics has two rows, so sums and medians count it twice, while metrics named
``videos`` count it once.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import minutes, period, utc_date
from viewtide.schemas import COUNTERS
from viewtide.settings import CUTOFF
from viewtide.sources.tables import StarSchema, read_star_schema

WIDE_COLUMNS = (
    "video_id",
    "topic",
    "title",
    "channel_title",
    "published_at",
    "duration_sec",
    *COUNTERS,
    "pub_year",
    "pub_date",
    "period",
    "duration_min",
)


def with_derived_columns(catalog: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Add ``pub_date`` and ``pub_year`` (both in UTC), ``period`` and ``duration_min``."""
    return catalog.withColumns(
        {
            "pub_date": utc_date("published_at"),
            "pub_year": F.year(utc_date("published_at")),
            "period": period(F.col("published_at"), cutoff),
            "duration_min": minutes(F.col("duration_sec")),
        }
    )


def linked_videos(star: StarSchema, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return one row per topic link, with the catalog columns and derived columns."""
    return with_derived_columns(star.catalog, cutoff).join(star.links, "video_id")


def report_rows(star: StarSchema, cutoff: datetime = CUTOFF) -> DataFrame:
    """Join the linked videos to their latest fact. All three tables share one join key."""
    return linked_videos(star, cutoff).join(star.latest(), "video_id")


def read_report_rows(
    spark: SparkSession, path: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Read report rows from a warehouse or a directory of plain tables."""
    return report_rows(read_star_schema(spark, path), cutoff)


def opens_video() -> Column:
    """Flag exactly one report row per video, so videos can be counted without a distinct.

    The join output is already partitioned by ``video_id``, so the window adds no shuffle.
    """
    return F.row_number().over(Window.partitionBy("video_id").orderBy(F.lit(0))) == 1


def filter_by_topics(df: DataFrame, topics: Collection[str] | None) -> DataFrame:
    """Filter to the given topics; ``None`` keeps all rows."""
    return df if topics is None else df.where(F.col("topic").isin(*topics))


def filter_by_channel(df: DataFrame, channel: str | None) -> DataFrame:
    """Filter by exact channel title; ``None`` keeps all rows."""
    return df if channel is None else df.where(F.col("channel_title") == channel)


def drop_null_channels(df: DataFrame) -> DataFrame:
    """Drop rows with a null channel title.

    Channels are keyed by exact title, so channels that share a title are treated as one.
    """
    return df.where(F.col("channel_title").isNotNull())
