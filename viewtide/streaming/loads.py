"""Streaming warehouse loads that use the same quality gate and input files as the batch jobs.

The gate validates complete batches, but a large batch spans many files and may be split across
micro-batches. The stream therefore carries only file arrival events. Each micro-batch then reads,
with the declared schema, the complete batches that are not in the load log at their current size.
Batches load in order, so an incomplete one blocks those after it. Incomplete batches and ignored
files are logged as warnings.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.jobs.load import BatchId, Load, chunk_batches, get_pending_batches
from viewtide.jobs.runs import validate_snapshots
from viewtide.jobs.staged import STAGED, load_stamps
from viewtide.schemas import SNAPSHOT
from viewtide.session import work_table
from viewtide.sources import delivery, landing
from viewtide.sources.files import Folder
from viewtide.sources.staging import RECORD_KEY, StagingArea, union_staged_records
from viewtide.sources.warehouse import open_warehouse
from viewtide.streaming.runner import start

logger = logging.getLogger(__name__)

_SNAPSHOT_FIELDS = (
    "item_id",
    "run_id",
    "run_kind",
    "id",
    "snapshot_date",
    "statistics",
)


def start_snapshot_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load snapshot runs as they land. Rejected runs are logged and do not stop the stream."""
    folder = Folder(spark, landing_dir)

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        # Counting and validating the items takes several passes, so cache to parse the JSON once.
        @cache
        def read_items(runs: frozenset[str]) -> DataFrame:
            return work_table(landing.read_runs(folder, runs).select(*_SNAPSHOT_FIELDS))

        def read_item_keys(runs: Collection[str]) -> DataFrame:
            return read_items(frozenset(runs)).select(
                F.col("run_id").alias("batch"), "item_id"
            )

        files_by_batch = {
            run: [name] for run, name in landing.list_run_files(folder).items()
        }
        for runs in chunk_batches(
            _get_ready_batches(
                folder, files_by_batch, read_item_keys, warehouse_dir, SNAPSHOT
            )
        ):
            load = Load(open_warehouse(spark, warehouse_dir), runs)
            items = read_items(frozenset(load.names(SNAPSHOT)))
            validate_snapshots(load, items.where(F.col("run_kind") == SNAPSHOT))
            load.commit()

    arrivals = delivery.stream_file_arrivals(folder, files_per_trigger)
    return start(arrivals, "landed_files", warehouse_dir, process_batch, every)


def start_staged_stream(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load staged batches as they arrive. Rejected batches are logged and do not stop the stream.

    Plain files have no manifest, so such a batch is loaded as is and reloaded when it grows.
    Write its catalog file last: the quality gate rejects the batch until that file exists.
    """
    staging = StagingArea(spark, staging_dir)

    def read_record_keys(stamps: Collection[str]) -> DataFrame:
        return union_staged_records(staging.read(stamps)).select("batch", *RECORD_KEY)

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        files_by_batch = staging.files_by_stamp()
        for stamps in chunk_batches(
            _get_ready_batches(
                staging.folder, files_by_batch, read_record_keys, warehouse_dir, STAGED
            )
        ):
            load_stamps(open_warehouse(spark, warehouse_dir), staging, stamps)

    arrivals = delivery.stream_file_arrivals(staging.folder, files_per_trigger)
    return start(arrivals, "staged_files", warehouse_dir, process_batch, every)


def _get_ready_batches(
    folder: Folder,
    files_by_batch: Mapping[str, list[str]],
    read_keys: Callable[[Collection[str]], DataFrame],
    warehouse_dir: str,
    kind: str,
) -> dict[BatchId, int]:
    """Return the pending batches and their sizes, stopping before the first incomplete batch."""
    for name in delivery.find_unexpected_entries(folder, files_by_batch):
        logger.warning(
            "%s is not taken: its name is not that of a batch", folder.child(name)
        )
    batch_sizes = {
        BatchId(kind, name): size
        for name, size in delivery.get_batch_sizes(folder, files_by_batch).items()
    }
    pending = get_pending_batches(
        open_warehouse(folder.spark, warehouse_dir), batch_sizes
    )

    incomplete = set(delivery.find_incomplete_batches(folder, files_by_batch))
    if manifest_batches := {batch.name for batch in pending} & set(
        delivery.list_manifest_batches(folder)
    ):
        counts_df = (
            read_keys(manifest_batches)
            .distinct()
            .groupBy(F.col("batch").cast("string"))
            .count()
        )
        actual_counts = dict(counts_df.collect())
        incomplete |= {
            n
            for n in manifest_batches
            if actual_counts.get(n, 0) < pending[BatchId(kind, n)]
        }

    ready = {}
    for batch, size in pending.items():
        if batch.name in incomplete:
            num_queued = len(pending) - len(ready) - 1
            logger.warning(
                "%s is not whole yet and waits, with %d behind it", batch, num_queued
            )
            break
        ready[batch] = size
    return ready
