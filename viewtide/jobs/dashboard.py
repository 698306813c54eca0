"""Build and publish the dashboard's report tables."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.merge import union_by_name
from viewtide.reports import channels, overview
from viewtide.reports.rows import WIDE_COLUMNS, filter_by_topics, report_rows
from viewtide.schemas import DOUBLE, LONG, STRING, record
from viewtide.session import run_concurrently, discarding_work_tables, work_table
from viewtide.settings import CUTOFF
from viewtide.sources.editions import Version, get_latest_version
from viewtide.sources.tables import read_star_schema

logger = logging.getLogger(__name__)

# Maps each report name to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "overview_kpis": "videos",
    "volume_by_topic_period": "n",
    "volume_by_year_topic": "n",
    "topic_share": "n",
    "median_views_by_topic_period": "median_views",
    "total_views_by_day": "total_views",
    "channel_stats": "total_views",
    "top_channels": "videos",
    "channel_topic_mix": "n",
    "channel_volume_by_year": "n",
    "channel_top_videos": "view_count",
}
CONTROL_TOTALS = record(report=STRING, n_rows=LONG, total=DOUBLE)


@discarding_work_tables()
def refresh_dashboard(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    cutoff: datetime = CUTOFF,
    topics: Collection[str] | None = None,
) -> Version | None:
    """Build all reports from one warehouse version and atomically replace the old ones.

    If the selected topics have no rows, nothing is written and ``None`` is returned.
    """
    star = read_star_schema(spark, warehouse_dir)
    wide_df = work_table(
        filter_by_topics(report_rows(star, cutoff), topics).select(*WIDE_COLUMNS)
    )
    if wide_df.isEmpty():
        logger.warning(
            "No measured video has one of the chosen topics. The reports stay as is."
        )
        return None
    reports = {
        "overview_kpis": overview.kpis(wide_df),
        "volume_by_topic_period": overview.volume_by_topic_period(wide_df),
        "volume_by_year_topic": overview.volume_by_year_topic(wide_df),
        "topic_share": overview.topic_share(wide_df),
        "median_views_by_topic_period": overview.median_views_by_topic_period(wide_df),
        "total_views_by_day": overview.total_views_by_day(star.facts),
        "channel_stats": channels.stats(wide_df),
        "top_channels": channels.top_channels(wide_df),
        "channel_topic_mix": channels.topic_mix(wide_df),
        "channel_volume_by_year": channels.volume_by_year(wide_df),
        "channel_top_videos": channels.top_videos(wide_df),
    }
    draft = get_latest_version(spark, output_dir).draft()
    run_concurrently(spark, lambda name: draft.rewrite(name, reports[name]), reports)
    return draft.publish()


def control_totals(dashboard: Version) -> DataFrame:
    """Return the row count and control total of each published report."""
    report_totals = (
        dashboard.read(report).agg(
            F.lit(report).alias("report"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias("total"),
        )
        for report, column in CONTROL_COLUMNS.items()
    )
    return union_by_name(report_totals)
