"""Audience metrics by topic and period. ``report_df`` is the output of ``report_rows``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.joins import skew_aware_join
from viewtide.operators.medians import exact_medians
from viewtide.operators.ordering import SLICE, log_bucket, with_running_total

GROUP = ("topic", "period")

# Videos under four minutes are short; videos over twenty minutes are long.
SHORT_VIDEO_THRESHOLD_SEC = 240
LONG_VIDEO_THRESHOLD_SEC = 1200


def age_adjusted_views(report_df: DataFrame) -> DataFrame:
    """Compute median age and median views per day, since older videos had longer to gain views."""
    age = F.greatest(F.datediff("snapshot_date", "pub_date"), F.lit(1))
    measures = {"age_days": age, "views_per_day": F.col("view_count") / age}
    medians = exact_medians(
        report_df.where(F.col("view_count").isNotNull()), GROUP, measures
    )
    return medians.select(*GROUP, "n", "median_age_days", "median_views_per_day")


def engagement_by_duration(report_df: DataFrame) -> DataFrame:
    """Compute likes and comments per view by duration bucket.

    When a video's counter is hidden (null), its views are also excluded from that rate.
    """
    seconds = F.col("duration_sec")
    length_band = (
        F.when(seconds < SHORT_VIDEO_THRESHOLD_SEC, "short")
        .when(seconds <= LONG_VIDEO_THRESHOLD_SEC, "medium")
        .when(seconds > LONG_VIDEO_THRESHOLD_SEC, "long")
        .otherwise("unknown")
    )

    def rate_per_view(counter_col: str) -> Column:
        is_valid = F.col(counter_col).isNotNull() & (F.col("view_count") > 0)
        reactions, views = (
            F.col(name).cast("double") for name in (counter_col, "view_count")
        )
        return F.sum(F.when(is_valid, reactions)) / F.sum(F.when(is_valid, views))

    return report_df.groupBy(*GROUP, length_band.alias("length_band")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("like_count").isNull()).alias("likes_hidden"),
        rate_per_view("like_count").alias("like_rate"),
        rate_per_view("comment_count").alias("comment_rate"),
    )


def view_concentration(report_df: DataFrame) -> DataFrame:
    """Compute the share of views held by the top 1% of videos, and the Gini coefficient.

    Gini is defined over all pairs, but equals a rank-weighted sum: the value at rank i of n has
    weight 2i - n - 1. Ties are pre-aggregated and occupy a contiguous range of ranks.
    """
    value_counts = (
        report_df.where(F.col("view_count") >= 0)
        .groupBy(*GROUP, "view_count")
        .agg(F.count("*").alias("times"))
        .withColumn(SLICE, log_bucket(F.col("view_count")))
    )
    group_sizes = value_counts.groupBy(*GROUP).agg(F.sum("times").alias("n"))
    ranked = with_running_total(
        value_counts, GROUP, ["view_count"], F.col("times"), "last_rank"
    )

    n = F.col("n")
    frequency = F.col("times")
    last_rank = F.col("last_rank")
    views = F.col("view_count").cast("double")
    top_percent_count = F.greatest(
        F.lit(0), F.least(frequency, last_rank - n + F.ceil(n / 100))
    )
    total_views = F.sum(views * frequency)
    rank_weighted_sum = F.sum(views * frequency * (2 * last_rank - frequency - n))
    return (
        skew_aware_join(ranked, group_sizes, GROUP)
        .groupBy(*GROUP, "n")
        .agg(
            (total_views / n).alias("mean_views"),
            F.try_divide(F.sum(views * top_percent_count), total_views).alias(
                "top_percent_share"
            ),
            F.try_divide(rank_weighted_sum, total_views * n).alias("gini"),
        )
    )
