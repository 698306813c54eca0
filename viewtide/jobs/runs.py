"""Load the collector's weekly discovery runs and daily snapshot runs.

A discovery run adds videos, their first readings and their topic links. A snapshot run collects
new counter readings for known videos and only adds facts.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.load import (
    BatchId,
    Load,
    LogEntry,
    chunk_batches,
    raise_if_blocked,
    get_pending_batches,
)
from viewtide.operators import quality
from viewtide.operators.batches import (
    Batches,
    flatten_discovered_items,
    extract_item_readings,
)
from viewtide.operators.discovery import aggregate_requested_videos
from viewtide.operators.merge import union_by_name
from viewtide.schemas import DISCOVERY, SNAPSHOT
from viewtide.session import discarding_work_tables, work_table
from viewtide.sources.tables import read_table, read_tables
from viewtide.sources.warehouse import open_warehouse


@discarding_work_tables()
def load_runs(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    kinds: Collection[str] = (DISCOVERY, SNAPSHOT),
    run_id: int | None = None,
    region: str | None = None,
    loaded_at: datetime | None = None,
) -> list[LogEntry]:
    """Load the landed runs that are new or have grown, as if processed sequentially.

    A blocked run is logged and does not stop later runs. Passing a ``run_id`` processes only that
    run, regardless of its previous status. A reprocessed run inserts only the missing facts and
    links, and updates its videos like any late-arriving run.
    """
    items = read_table(spark, input_dir, "video_items")
    pending = list_landed_runs(spark, input_dir, kinds, run_id)
    if run_id is None:
        pending = get_pending_batches(open_warehouse(spark, warehouse_dir), pending)
    elif not pending:
        raise FileNotFoundError(
            f"{input_dir} holds no {' or '.join(kinds)} run {run_id}"
        )

    entries = []
    for runs in chunk_batches(pending):
        load = Load(open_warehouse(spark, warehouse_dir), runs, loaded_at)
        if run_ids := get_run_ids(load, DISCOVERY):
            batch_col = load.position(DISCOVERY, F.col("run_id"))
            discoveries = build_discovery_batches(
                spark, input_dir, run_ids, batch_col, region
            )
            load.gate(
                DISCOVERY, discoveries, quality.find_discovery_violations(discoveries)
            )
        if run_ids := get_run_ids(load, SNAPSHOT):
            validate_snapshots(load, _filter_by_runs(items, SNAPSHOT, run_ids))
        entries += load.commit()
    return entries


def list_landed_runs(
    spark: SparkSession,
    input_dir: str,
    kinds: Collection[str],
    run_id: int | None = None,
) -> dict[BatchId, int]:
    """Map each run that has items, in order, to its count of distinct items and search pages."""
    items = read_table(spark, input_dir, "video_items")
    dfs = [
        items.select("run_id", "run_kind", "item_id").where(
            F.col("run_kind").isin(*kinds)
        )
    ]
    if DISCOVERY in kinds:
        pages = read_table(spark, input_dir, "search_pages")
        dfs.append(
            pages.select("run_id", F.lit(DISCOVERY).alias("run_kind"), "page_id")
        )
    landed = (
        union_by_name(dfs)
        if run_id is None
        else union_by_name(dfs).where(F.col("run_id") == run_id)
    )
    run_counts = (
        landed.distinct()
        .groupBy("run_id", "run_kind")
        .agg(F.count("*"), F.count("item_id"))
    )
    return {
        BatchId(kind, str(landed_run_id)): extent
        for landed_run_id, kind, extent, n_items in sorted(run_counts.collect())
        if n_items
    }


def run_discovery(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_id: int,
    region: str | None = None,
) -> list[LogEntry]:
    """Load one discovery run, or raise ``BlockedBatchError`` and leave the tables unchanged."""
    entries = load_runs(spark, input_dir, warehouse_dir, [DISCOVERY], run_id, region)
    raise_if_blocked(entries)
    return entries


def run_snapshot(
    spark: SparkSession, input_dir: str, warehouse_dir: str, run_id: int
) -> list[LogEntry]:
    """Load one snapshot run, or raise ``BlockedBatchError`` and leave the tables unchanged."""
    entries = load_runs(spark, input_dir, warehouse_dir, [SNAPSHOT], run_id)
    raise_if_blocked(entries)
    return entries


def build_discovery_batches(
    spark: SparkSession,
    input_dir: str,
    run_ids: Sequence[int] | None,
    batch_col: Column,
    region: str | None = None,
) -> Batches:
    """Build and materialize the records of the given discovery runs, or of all runs if ``None``."""
    pages, terms, items = read_tables(
        spark, input_dir, "search_pages", "search_terms", "video_items"
    )
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin(*run_ids))
    run_items = _filter_by_runs(items, DISCOVERY, run_ids)
    discoveries = flatten_discovered_items(
        run_items, aggregate_requested_videos(pages, terms), batch_col, region
    )
    return Batches.of_discoveries(work_table(discoveries))


def validate_snapshots(load: Load, items: DataFrame) -> None:
    """Apply the load's quality gate to the items of its snapshot runs."""
    validate_readings(
        load,
        SNAPSHOT,
        extract_item_readings(items, load.position(SNAPSHOT, F.col("run_id"))),
    )


def validate_readings(load: Load, kind: str, readings: DataFrame) -> None:
    """Apply the quality gate to readings of videos that are already known as of their batch.

    A video is known if it is in the catalog or added by an earlier batch of this load. Readings of
    other videos are ignored, even if they are invalid.
    """
    known_videos = load.catalog.select(
        "video_id", F.lit(0).cast("long").alias("known_after")
    )
    if load.accepted is not None and load.accepted.catalog is not None:
        incoming_videos = load.accepted.catalog.groupBy("video_id").agg(
            F.min("batch").alias("known_after")
        )
        known_videos = union_by_name(
            [known_videos, incoming_videos.join(load.catalog, "video_id", "left_anti")]
        )
    matched_readings = readings.join(known_videos, "video_id").where(
        F.col("batch") > F.col("known_after")
    )
    batches = Batches.of_readings(matched_readings).map(work_table)
    load.gate(kind, batches, quality.quality_violations(batches, quality.READING_RULES))


def get_run_ids(load: Load, kind: str) -> list[int]:
    return [int(name) for name in load.names(kind)]


def _filter_by_runs(
    items: DataFrame, kind: str, run_ids: Sequence[int] | None
) -> DataFrame:
    filtered = items.where(F.col("run_kind") == kind)
    return (
        filtered if run_ids is None else filtered.where(F.col("run_id").isin(*run_ids))
    )
