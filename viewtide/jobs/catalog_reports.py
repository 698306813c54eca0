"""Publish the catalog search and validation reports for the latest warehouse version."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.merge import union_by_name
from viewtide.reports import catalog
from viewtide.schemas import CATALOG_TABLE
from viewtide.session import run_concurrently, discarding_work_tables
from viewtide.sources.editions import Version, get_latest_version
from viewtide.sources.warehouse import open_warehouse

# Maps each report name to its builder function and the SQL aggregate for its summary metric.
REPORTS = {
    "filter_publication_window": (
        catalog.videos_in_windows,
        "count(DISTINCT video_id)",
    ),
    "discover_topics_from_catalog": (catalog.topics_by_search, "sum(searches)"),
    "check_table_constraints": (catalog.unstorable_values, "count(DISTINCT video_id)"),
    "snapshot_checks": (catalog.snapshot_violations, "count(DISTINCT video_id)"),
    "catalog_drift": (catalog.drift, "count(DISTINCT video_id)"),
    "channel_identity_groups": (catalog.channel_groups, "count(DISTINCT group_id)"),
    "search_term_yield": (catalog.term_yield, "sum(new_videos)"),
}


def publish_catalog_reports(
    spark: SparkSession,
    warehouse_dir: str,
    input_dir: str,
    output_dir: str,
    report_names: Collection[str] = tuple(REPORTS),
) -> Version:
    """Build the given reports from one warehouse version and atomically replace the old ones."""
    videos = open_warehouse(spark, warehouse_dir).read(CATALOG_TABLE)
    draft = get_latest_version(spark, output_dir).draft()

    @discarding_work_tables()
    def write_report(name: str) -> None:
        build_report, _ = REPORTS[name]
        draft.rewrite(name, build_report(videos, input_dir))

    run_concurrently(spark, write_report, report_names)
    return draft.publish()


def summarize_reports(version: Version) -> DataFrame:
    """Return the row count and summary metric (``figure``) of each published ``report``."""
    return union_by_name(
        version.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.expr(metric_expr), F.lit(0)).alias("figure"),
        )
        for name, (_, metric_expr) in REPORTS.items()
        if name in version.tables
    )
