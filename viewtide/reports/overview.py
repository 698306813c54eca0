"""Overview reports. ``df`` holds report rows; see :mod:`viewtide.reports.rows`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import period_counts
from viewtide.functions.text import joined
from viewtide.operators.medians import exact_medians
from viewtide.reports.rows import opens_video
from viewtide.settings import MIN_TREND_POINTS


def kpis(df: DataFrame) -> DataFrame:
    """Return one row with distinct video and channel counts, row counts per period, and topics."""
    counts = (
        df.withColumn("opens_video", opens_video())
        .groupBy("channel_title", "topic")
        .agg(F.count_if("opens_video").alias("videos"), *period_counts())
    )
    video_count, *period_totals = (
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[2:]
    )
    return counts.agg(
        video_count,
        F.count_distinct("channel_title").alias("channels"),
        *period_totals,
        joined(F.sort_array(F.collect_set("topic")), ",").alias("topics"),
    )


def distinct_topics(df: DataFrame) -> DataFrame:
    """Return the distinct topics, sorted."""
    return df.select("topic").distinct().orderBy("topic")


def volume_by_topic_period(df: DataFrame) -> DataFrame:
    """Count publications per topic before and after the cutoff."""
    return df.groupBy("topic", "period").agg(F.count("*").alias("n"))


def volume_by_year_topic(df: DataFrame) -> DataFrame:
    """Count publications per year and topic. Years with no publications are omitted."""
    return df.groupBy("pub_year", "topic").agg(F.count("*").alias("n"))


def topic_share(df: DataFrame) -> DataFrame:
    """Compute each topic's publication count and share of the total."""
    counts = df.groupBy("topic").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy())
    )


def median_views_by_topic_period(df: DataFrame) -> DataFrame:
    """Compute exact median views per topic and period. Viral outliers would skew a mean."""
    medians = exact_medians(df, ["topic", "period"], {"views": F.col("view_count")})
    return medians.select("topic", "period", "median_views")


def total_views_by_day(facts: DataFrame) -> DataFrame:
    """Sum lifetime views per snapshot date, oldest first, without forward-filling gaps."""
    daily_totals = facts.groupBy("snapshot_date").agg(
        F.sum("view_count").alias("total_views")
    )
    return daily_totals.withColumns(
        {
            "day_no": F.row_number().over(Window.orderBy("snapshot_date")),
            "trend_ready": F.count("*").over(Window.partitionBy()) >= MIN_TREND_POINTS,
        }
    ).orderBy("snapshot_date")
