"""Publication trends around the cutoff. ``report_df`` is the output of ``report_rows``.

Unpartitioned windows are only applied to data already aggregated to one row per topic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import (
    SECONDS_PER_DAY,
    month_number,
    month_start,
    period,
    period_counts,
    utc_date,
)
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.medians import exact_medians
from viewtide.operators.ordering import SLICE, with_previous
from viewtide.reports.rows import drop_null_channels
from viewtide.settings import CONTROL_TOPIC, CUTOFF, STUDY_START

MIN_MONTHS_TO_FIT = 2


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return dividend / F.when(divisor > 0, divisor)


def _to_month_number(timestamp: datetime) -> Column:
    return month_number(utc_date(F.lit(timestamp)))


def rate_change(
    report_df: DataFrame,
    start: datetime = STUDY_START,
    cutoff: datetime = CUTOFF,
    control_topic: str = CONTROL_TOPIC,
) -> DataFrame:
    """Compare daily publication rates before and after the cutoff, and against the control topic.

    The post-cutoff period ends on the latest publication date across all topics.
    """
    all_topics = Window.partitionBy()
    start_day = utc_date(F.lit(start))
    cutoff_day = utc_date(F.lit(cutoff))
    days_after = F.datediff(F.max("last_day").over(all_topics), cutoff_day) + 1
    control_ratio = F.max(
        F.when(F.col("topic") == control_topic, F.col("rate_ratio"))
    ).over(all_topics)
    return (
        report_df.where(F.col("published_at") >= F.lit(start))
        .withColumn("period", period(F.col("published_at"), cutoff))
        .groupBy("topic")
        .agg(*period_counts(), F.max("pub_date").alias("last_day"))
        .withColumn(
            "rate_before",
            _safe_divide(F.col("n_before"), F.datediff(cutoff_day, start_day)),
        )
        .withColumn("rate_after", _safe_divide(F.col("n_after"), days_after))
        .withColumn(
            "rate_ratio", _safe_divide(F.col("rate_after"), F.col("rate_before"))
        )
        .withColumn(
            "ratio_vs_control", _safe_divide(F.col("rate_ratio"), control_ratio)
        )
        .drop("last_day")
    )


def growth_sensitivity(report_df: DataFrame) -> DataFrame:
    """Measure how sensitive each topic's post-cutoff publication share is to individual channels.

    Videos from the same channel are not independent, so ``standard_error`` is a
    leave-one-channel-out jackknife estimate. It needs no extra pass: each channel's counts are
    subtracted from its topic's totals. ``lowest_share`` and ``highest_share`` are the minimum and
    maximum leave-one-out shares. All three are null for a topic with a single channel. Rows with
    a null channel title are excluded.
    """
    per_channel = (
        drop_null_channels(report_df)
        .groupBy("topic", "channel_title")
        .agg(*period_counts())
    )
    channel_total = F.col("n_before") + F.col("n_after")
    topic_totals = per_channel.groupBy("topic").agg(
        F.sum(channel_total).alias("n"), F.sum("n_after").alias("all_after")
    )
    jackknife_share = _safe_divide(
        F.col("all_after") - F.col("n_after"), F.col("n") - channel_total
    )
    return (
        skew_aware_join(per_channel, topic_totals, ["topic"])
        .groupBy("topic", "n", (F.col("all_after") / F.col("n")).alias("after_share"))
        .agg(
            F.count("*").alias("channels"),
            F.sqrt((F.count("*") - 1) * F.var_pop(jackknife_share)).alias(
                "standard_error"
            ),
            F.min(jackknife_share).alias("lowest_share"),
            F.max(jackknife_share).alias("highest_share"),
        )
    )


def _monthly_counts(
    report_df: DataFrame, from_month: Column | None = None
) -> DataFrame:
    """Count publications per topic and month, zero-filled over the date range of all topics.

    The series starts at ``from_month`` if that is earlier. ``last_month`` holds its final month.
    """
    all_topics = Window.partitionBy()
    min_month = F.min(F.array_min(F.map_keys("counts"))).over(all_topics)
    max_month = F.max(F.array_max(F.map_keys("counts"))).over(all_topics)
    return (
        report_df.groupBy("topic", month_number(F.col("pub_date")).alias("month"))
        .count()
        .groupBy("topic")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "first_month",
            min_month if from_month is None else F.least(min_month, from_month),
        )
        .withColumn("last_month", max_month)
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .withColumn("n", F.coalesce(F.try_element_at("counts", "month"), F.lit(0)))
        .select("topic", "month", "n", "last_month")
    )


def monthly_trend(report_df: DataFrame) -> DataFrame:
    """Return monthly counts per topic with running total, 12-month moving mean and YoY change."""
    month_window = Window.partitionBy("topic").orderBy("month")
    return _monthly_counts(report_df).select(
        "topic",
        month_start(F.col("month")).alias("pub_month"),
        "n",
        F.sum("n").over(month_window).alias("running_n"),
        F.avg("n").over(month_window.rowsBetween(-11, 0)).alias("avg_12m"),
        (F.col("n") - F.lag("n", 12).over(month_window)).alias("year_change"),
    )


def trend_break(
    report_df: DataFrame, start: datetime = STUDY_START, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit an interrupted time series per topic: baseline level and slope, and the change in each.

    Time 0 is the month after the cutoff month. The last month is excluded as incomplete. Allowing
    both level and slope to change is equivalent to fitting one least-squares line on each side.
    """
    t = F.col("month") - _to_month_number(cutoff) - 1
    in_fit_range = (F.col("month") >= _to_month_number(start)) & (
        F.col("month") < F.col("last_month")
    )
    t_before = F.when(in_fit_range & (t < 0), t)
    t_after = F.when(in_fit_range & (t >= 0), t)
    coefficients = {
        "base_level": F.regr_intercept("n", t_before),
        "base_slope": F.regr_slope("n", t_before),
        "level_change": F.regr_intercept("n", t_after)
        - F.regr_intercept("n", t_before),
        "slope_change": F.regr_slope("n", t_after) - F.regr_slope("n", t_before),
    }
    has_enough_months = (
        F.least(F.count(t_before), F.count(t_after)) >= MIN_MONTHS_TO_FIT
    )
    return (
        _monthly_counts(report_df, _to_month_number(start))
        .groupBy("topic")
        .agg(
            F.count_if(in_fit_range).cast("int").alias("months"),
            *[
                F.when(has_enough_months, value).alias(name)
                for name, value in coefficients.items()
            ],
        )
    )


def topic_overlap(report_df: DataFrame) -> DataFrame:
    """Compute the shared video count and Jaccard index for each topic pair and period.

    Videos are pre-aggregated by topic set, so pairs are generated once per distinct set rather
    than once per video.
    """
    topic_set_counts = (
        report_df.groupBy("video_id", "period")
        .agg(F.sort_array(F.collect_set("topic")).alias("topics"))
        .groupBy("period", "topics")
        .agg(F.count("*").alias("videos"))
        .withColumn("topic_a", F.explode("topics"))
    )
    pair_counts = (
        topic_set_counts.withColumn("topic_b", F.explode("topics"))
        .groupBy("period", "topic_a", "topic_b")
        .agg(F.sum("videos").alias("n_both"))
    )
    # A topic's largest intersection is with itself, so the window maximum equals its size.
    size_a, size_b = (
        F.max("n_both").over(Window.partitionBy("period", side))
        for side in ("topic_a", "topic_b")
    )
    return (
        pair_counts.withColumn("n_either", size_a + size_b - F.col("n_both"))
        .where(F.col("topic_a") < F.col("topic_b"))
        .withColumn("jaccard", F.col("n_both") / F.col("n_either"))
    )


def entry_cohorts(report_df: DataFrame) -> DataFrame:
    """Count yearly publications and active channels by cohort (a channel's first year in a topic)."""
    entry_year = F.min("pub_year").over(Window.partitionBy("topic", "channel_title"))
    cohort_size = F.max("channels").over(Window.partitionBy("topic", "entry_year"))
    return (
        drop_null_channels(report_df)
        .groupBy("topic", "channel_title", "pub_year")
        .agg(F.count("*").alias("n"))
        .withColumn("entry_year", entry_year)
        .groupBy("topic", "entry_year", "pub_year")
        .agg(F.sum("n").alias("n"), F.count("*").alias("channels"))
        .withColumn("retention", F.col("channels") / cohort_size)
    )


def upload_cadence(catalog: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Compute the count, median and maximum of the gaps between uploads per channel and period.

    Each gap is assigned to the period of the later video.
    """
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    upload_times = (
        catalog.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id", F.unix_micros("published_at").alias("moment"))
        .agg(F.count("*").alias("videos"))
        .withColumn(SLICE, F.floor(F.col("moment") / (7 * micros_per_day)))
    )

    def make_gap(days: Column, weight: Column) -> Column:
        return F.struct(days.alias("days"), weight.cast("long").alias("times"))

    gap_since_previous = make_gap(
        (F.col("moment") - F.col("previous")) / micros_per_day, F.lit(1)
    )
    zero_gaps = make_gap(F.lit(0.0), F.col("videos") - 1)
    weighted_gaps = (
        with_previous(upload_times, ["channel_id"], ["moment"], "moment", "previous")
        .select(
            "channel_id",
            period(F.timestamp_micros("moment"), cutoff).alias("period"),
            F.inline(F.array(gap_since_previous, zero_gaps)),
        )
        .where(F.col("days").isNotNull() & (F.col("times") > 0))
    )
    gap_stats = exact_medians(
        weighted_gaps, ["channel_id", "period"], {"days": F.col("days")}, F.col("times")
    )
    return gap_stats.withColumnsRenamed({"n": "pauses", "max_days": "longest_days"})
