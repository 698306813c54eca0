"""Video reports: title lookups and counter histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.ordering import Order, with_row_number
from viewtide.schemas import COUNTERS
from viewtide.settings import MIN_TREND_POINTS

METRICS = {"view_count": "views", "like_count": "likes", "comment_count": "comments"}


def most_viewed_order() -> Order:
    """Return the sort order for all video lists: views descending, with unique tie-breakers."""
    return [F.desc_nulls_last("view_count"), "video_id", "topic"]


def titles_by_views(df: DataFrame) -> DataFrame:
    """Rank all report rows by view count, storing the rank in ``place``."""
    columns = ["title", "video_id", "topic", "view_count"]
    return with_row_number(df.select(*columns), most_viewed_order()).select(
        "place", *columns
    )


def build_video_cards(df: DataFrame) -> DataFrame:
    """Build one summary card per title from the row with the lowest video ID and topic.

    ``candidates`` is the number of distinct videos that share the title.
    """
    card_struct = F.struct(
        "video_id", "channel_title", "topic", "pub_date", *COUNTERS, "duration_min"
    )
    return (
        df.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min_by(card_struct, F.struct("video_id", "topic")).alias("card"),
            F.count_distinct("video_id").alias("candidates"),
        )
        .select("title", "card.*", "candidates")
    )


def card(df: DataFrame, title: str | None = None) -> DataFrame:
    """Return the summary card for one title, by default the most viewed one."""
    titled_df = df.where(F.col("title").isNotNull())
    selected_title = (
        get_most_viewed_value(titled_df, "title") if title is None else title
    )
    return build_video_cards(df.where(F.col("title") == selected_title))


def get_most_viewed_value(df: DataFrame, column: str) -> Column:
    """Return ``column`` from the most viewed report row as a scalar subquery."""
    return df.orderBy(*most_viewed_order()).limit(1).select(column).scalar()


def history(facts: DataFrame, video_id: Column | str) -> DataFrame:
    """Return the facts for one video, oldest first."""
    point_no = F.row_number().over(
        Window.partitionBy("video_id").orderBy("snapshot_date")
    )
    return (
        facts.where(F.col("video_id") == video_id)
        .select("video_id", point_no.alias("point_no"), "snapshot_date", *COUNTERS)
        .orderBy("snapshot_date")
    )


def unpivot_history(facts: DataFrame) -> DataFrame:
    """Unpivot to one row per fact and metric for charting. Rows with null counters are kept."""
    return facts.withColumnsRenamed(METRICS).unpivot(
        ["video_id", "snapshot_date"], list(METRICS.values()), "metric", "value"
    )


def trend_readiness(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each video's snapshot count, date range and whether it has enough data for a trend."""
    snapshot_stats = facts.groupBy("video_id").agg(
        F.count("*").alias("snapshots"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    return (
        catalog.select("video_id")
        .join(snapshot_stats, "video_id", "left")
        .fillna({"snapshots": 0})
        .withColumn("trend_ready", F.col("snapshots") >= MIN_TREND_POINTS)
    )
