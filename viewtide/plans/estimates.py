"""Fast approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.analysis import sketches
from viewtide.reports.rows import read_report_rows
from viewtide.session import new_work_dir
from viewtide.sources.editions import get_latest_version
from viewtide.sources.tables import read_star_schema, read_table

REACH_TABLE = "daily_reach"


def approx_overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels per topic and period, with subtotals and totals."""
    return sketches.overview_counts(read_report_rows(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of views for each snapshot date and topic."""
    star = read_star_schema(spark, data_dir)
    return sketches.view_quantiles(star.facts, star.links)


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct videos and channels over a rolling seven-day window.

    Daily sketches are published under ``summary_dir``, and the estimates use only these sketches.
    """
    draft = get_latest_version(
        spark, summary_dir or new_work_dir(spark, "reach")
    ).draft()
    items = read_table(spark, data_dir, "video_items")
    draft.rewrite(REACH_TABLE, sketches.daily_reach_sketches(items))
    return sketches.weekly_reach(draft.publish().read(REACH_TABLE))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tags on roughly 2% or more of each topic's videos, with estimated counts."""
    star = read_star_schema(spark, data_dir)
    return sketches.frequent_tags(star.catalog, star.links)
