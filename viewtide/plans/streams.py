"""Run each streaming query until all available input is processed, then read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.plans.workbench import (
    read_video_inventory,
    restore_staging_dir,
    create_scratch_warehouse,
)
from viewtide.schemas import SNAPSHOT
from viewtide.session import new_work_dir
from viewtide.sources.editions import get_latest_version
from viewtide.sources.landing import write_runs
from viewtide.sources.tables import (
    read_star_schema,
    read_table,
    read_tables,
    stream_table,
)
from viewtide.streaming import drops, links, loads, monitors


def _stream_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "video_items")


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshot runs as JSON files, load them as a stream and return the fact table."""
    landing_dir = new_work_dir(spark, "landing")
    warehouse_dir = create_scratch_warehouse(spark, data_dir)
    items = read_table(spark, data_dir, "video_items")
    write_runs(items.where(F.col("run_kind") == SNAPSHOT), landing_dir)
    loads.start_snapshot_stream(spark, landing_dir, warehouse_dir).awaitTermination()
    return read_star_schema(spark, warehouse_dir).facts


def staged_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches as a stream and return one row per video in the final catalog."""
    warehouse_dir = create_scratch_warehouse(spark, data_dir)
    loads.start_staged_stream(
        spark, restore_staging_dir(spark, data_dir), warehouse_dir
    ).awaitTermination()
    return read_video_inventory(spark, warehouse_dir)


def latest_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the video items and return the latest counters for each video."""
    output_dir = new_work_dir(spark, "latest-counters")
    monitors.start_latest_counters(
        _stream_video_items(spark, data_dir), output_dir
    ).awaitTermination()
    return monitors.read_latest_counters(spark, output_dir)


def daily_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the video items and return total views per day, deduplicated by video and day."""
    output_dir = new_work_dir(spark, "daily-views")
    monitors.start_daily_views(
        _stream_video_items(spark, data_dir), output_dir
    ).awaitTermination()
    return get_latest_version(spark, output_dir).read(monitors.DAILY_VIEWS_TABLE)


def ingest_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid items per ten-minute window, as an early warning of blocked runs."""
    output_dir = new_work_dir(spark, "ingest-health")
    monitors.start_ingest_health(
        _stream_video_items(spark, data_dir), output_dir
    ).awaitTermination()
    return get_latest_version(spark, output_dir).read(monitors.INGEST_HEALTH_TABLE)


def new_topic_links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic links from streamed search hits and items that are not yet in the warehouse."""
    output_dir = new_work_dir(spark, "new-links")
    pages = stream_table(spark, data_dir, "search_pages")
    terms, existing_links = read_tables(spark, data_dir, "search_terms", "video_topic")
    links.start_new_links(
        pages, _stream_video_items(spark, data_dir), terms, existing_links, output_dir
    ).awaitTermination()
    return links.read_new_links(spark, output_dir)


def counter_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the video items and return an alert for each decrease in a video's view count."""
    output_dir = new_work_dir(spark, "counter-drops")
    drops.start_counter_drops(
        _stream_video_items(spark, data_dir), output_dir
    ).awaitTermination()
    return drops.read_counter_drops(spark, output_dir)
