"""Backfill snapshots directly from the raw JSON responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.load import (
    BatchId,
    Load,
    LogEntry,
    chunk_batches,
    get_pending_batches,
)
from viewtide.jobs.runs import validate_readings, get_run_ids
from viewtide.operators.normalize import counter_columns
from viewtide.operators.responses import (
    deduplicate_pages,
    explode_page_items,
    parse_pages,
    unreadable_pages,
)
from viewtide.schemas import FACT_TABLE
from viewtide.session import checkpoint, discarding_work_tables
from viewtide.sources.editions import Draft, Version
from viewtide.sources.tables import read_table
from viewtide.sources.warehouse import open_warehouse, read_with_lineage

RESPONSES = "responses"
UNREADABLE_TABLE = "unreadable_pages"


def read_responses(pages: DataFrame, quarantine_draft: Draft) -> DataFrame:
    """Parse pages into resources, appending each unreadable page to ``UNREADABLE_TABLE`` once."""
    parsed = checkpoint(parse_pages(deduplicate_pages(pages)))
    unreadable = unreadable_pages(parsed)
    if UNREADABLE_TABLE in quarantine_draft.tables:
        unreadable = unreadable.join(
            quarantine_draft.read(UNREADABLE_TABLE), "page_id", "left_anti"
        )
    quarantine_draft.append(UNREADABLE_TABLE, unreadable.hint("rebalance"))
    return explode_page_items(parsed)


@discarding_work_tables()
def backfill_responses(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    retry_blocked: bool = False,
    loaded_at: datetime | None = None,
) -> list[LogEntry]:
    """Load each new or grown run in ``detail_pages``. Unreadable pages do not block a run."""
    pages = read_table(spark, input_dir, "detail_pages")
    page_counts = sorted(
        pages.groupBy("run_id").agg(F.count_distinct("page_id")).collect()
    )
    landed = {
        BatchId(RESPONSES, str(run_id)): n_pages for run_id, n_pages in page_counts
    }
    pending = get_pending_batches(
        open_warehouse(spark, warehouse_dir), landed, retry_blocked
    )
    entries = []
    for batches in chunk_batches(pending):
        load = Load(open_warehouse(spark, warehouse_dir), batches, loaded_at)
        run_pages = pages.where(F.col("run_id").isin(get_run_ids(load, RESPONSES)))
        validate_resources(load, RESPONSES, read_responses(run_pages, load.draft))
        entries += load.commit()
    return entries


def validate_resources(load: Load, kind: str, resources: DataFrame) -> None:
    """Apply the load's quality gate to parsed resources, treating each run as one snapshot."""
    readings = resources.select(
        load.position(kind, F.col("run_id")).alias("batch"),
        F.struct("page_id", "item_no").alias("row_id"),
        F.col("id").alias("video_id"),
        "snapshot_date",
        *counter_columns(),
    )
    validate_readings(load, kind, readings)


def read_recovered_facts(version: Version) -> DataFrame:
    """Read the facts loaded from raw responses, each with the ``run_id`` that added it."""
    return (
        read_with_lineage(version, FACT_TABLE)
        .where(F.col("added_by").startswith(f"{RESPONSES}/"))
        .withColumn("run_id", F.substring_index("added_by", "/", -1).cast("long"))
        .drop("added_by")
    )
