"""Load the daily snapshot from raw response files, which may still be landing during the job."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.load import (
    BatchId,
    Load,
    LogEntry,
    chunk_batches,
    get_pending_batches,
)
from viewtide.jobs.responses import validate_resources
from viewtide.jobs.runs import get_run_ids
from viewtide.operators.responses import explode_page_items
from viewtide.session import discarding_work_tables
from viewtide.sources.editions import Draft
from viewtide.sources.files import Folder
from viewtide.sources.inbox import read_pages, list_run_folders
from viewtide.sources.warehouse import open_warehouse

logger = logging.getLogger(__name__)

INBOX = "inbox"
SKIPPED_FILES_TABLE = "skipped_files"
UNREADABLE = "unreadable"
MISPLACED = "misplaced"


class InboxReport(NamedTuple):
    """The load result of one run, with its total, unreadable and misplaced file counts."""

    entry: LogEntry
    pages: int = 0
    unreadable: int = 0
    misplaced: int = 0


@discarding_work_tables()
def load_inbox(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    run_id: int | None = None,
    loaded_at: datetime | None = None,
) -> list[InboxReport]:
    """Validate and load each run that is new or has new files, or force a load of ``run_id``.

    A run's batch always includes all of its files so far, and previously loaded facts are retained.
    Files that are not a single well-formed JSON object, or are outside a date partition, do not
    block the batch. They are recorded in the warehouse's ``skipped_files`` table.
    """
    inbox = Folder(spark, inbox_dir)
    run_folders = list_run_folders(inbox)
    for name in sorted(set(inbox.names()) - set(run_folders.values())):
        logger.warning(
            "%s is not taken: it is no folder run_id=<number>", inbox.child(name)
        )
    if not inbox.has(".") or run_id not in (None, *run_folders):
        raise FileNotFoundError(f"{inbox_dir} holds no such run")

    selected_runs = run_folders if run_id is None else [run_id]
    pending = {
        BatchId(INBOX, str(run)): inbox.extent(run_folders[run])
        for run in selected_runs
    }
    if run_id is None:
        pending = get_pending_batches(open_warehouse(spark, warehouse_dir), pending)

    reports = []
    for chunk in chunk_batches(pending):
        load = Load(open_warehouse(spark, warehouse_dir), chunk, loaded_at)
        pages = read_pages(
            inbox, [run_folders[run] for run in get_run_ids(load, INBOX)]
        )
        reason = F.when(F.isnull("snapshot_date"), MISPLACED).when(
            ~F.col("readable"), UNREADABLE
        )
        pages = pages.withColumn("reason", reason)
        skip_counts = [
            F.count_if(F.col("reason") == code) for code in (UNREADABLE, MISPLACED)
        ]
        run_stats = pages.groupBy("run_id").agg(F.count("*"), *skip_counts).collect()
        file_counts = {str(run): counts for run, *counts in run_stats}
        if any(
            unreadable + misplaced for _, unreadable, misplaced in file_counts.values()
        ):
            _record_skipped_files(load.draft, pages)
        validate_resources(
            load, INBOX, explode_page_items(pages.where(F.isnull("reason")))
        )
        reports += [
            InboxReport(entry, *file_counts.get(entry.name, ()))
            for entry in load.commit()
        ]
    for report in reports:
        if num_skipped := report.unreadable + report.misplaced:
            logger.warning(
                "Run %s has %d file(s) in %s",
                report.entry.name,
                num_skipped,
                SKIPPED_FILES_TABLE,
            )
    return reports


def _record_skipped_files(draft: Draft, pages: DataFrame) -> None:
    skipped_df = pages.select(
        "run_id", F.col("page_id").alias("file"), "reason"
    ).dropna()
    if SKIPPED_FILES_TABLE in draft.tables:
        skipped_df = skipped_df.subtract(draft.read(SKIPPED_FILES_TABLE))
    draft.append(SKIPPED_FILES_TABLE, skipped_df.hint("rebalance"))
