"""Manual ingestion: extract to staged files, validate them and load them into the warehouse."""

from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.jobs.load import (
    BatchId,
    Load,
    LogEntry,
    chunk_batches,
    raise_if_blocked,
    get_pending_batches,
)
from viewtide.jobs.runs import build_discovery_batches
from viewtide.operators import gate, quality
from viewtide.operators.batches import Batches
from viewtide.schemas import DISCOVERY, STRING
from viewtide.session import (
    checkpoint,
    run_concurrently,
    discarding_work_tables,
    create_small_df,
)
from viewtide.sources import delivery
from viewtide.sources.editions import Version
from viewtide.sources.staging import FILE_KINDS, StagingArea
from viewtide.sources.tables import read_table
from viewtide.sources.warehouse import open_warehouse

STAGED = "staged"
STAMP_FORMAT = "%Y%m%d_%H%M%S"
VALIDATION_EXAMPLES = 20


@discarding_work_tables()
def extract(
    spark: SparkSession,
    input_dir: str,
    staging_dir: str,
    run_id: int | None = None,
    region: str | None = None,
    stamp: str | None = None,
) -> str | None:
    """Stage a discovery run, by default the latest, without validating it.

    Returns the timestamp of the files, by default the current UTC time, or ``None`` if the run
    does not exist and nothing was written.
    """
    items = read_table(spark, input_dir, "video_items").where(
        F.col("run_kind") == DISCOVERY
    )
    candidates = items if run_id is None else items.where(F.col("run_id") == run_id)
    selected_run_id = candidates.agg(F.max("run_id")).first()[0]
    if selected_run_id is None:
        return None
    stamp = stamp or datetime.now(UTC).strftime(STAMP_FORMAT)
    records = build_discovery_batches(
        spark, input_dir, [selected_run_id], F.lit(stamp), region
    )
    StagingArea(spark, staging_dir).write(records, whole_stamp=stamp)
    return stamp


@dataclass(frozen=True)
class ValidationResult:
    """Row counts and quality violations for the latest staged files."""

    dim_rows: int
    fact_rows: int
    topic_rows: int
    violations: int
    examples: list[str]

    @property
    def exit_code(self) -> int:
        return 1 if self.violations else 0

    def __str__(self) -> str:
        summary = f"{self.dim_rows} catalog, {self.fact_rows} fact and {self.topic_rows} link records"
        return gate.describe_violations(summary, self.violations, self.examples)


@discarding_work_tables()
def validate(spark: SparkSession, staging_dir: str) -> ValidationResult:
    """Validate the latest file of each kind as one batch, without loading anything."""
    staging = StagingArea(spark, staging_dir)
    batch = _to_single_batch(staging.read_one_of_each(staging.newest_stamps()))
    expected_batches = create_small_df(
        spark, [(1,)], schemas.record(batch=schemas.LONG)
    )
    violations = checkpoint(quality.quality_violations(batch))
    result = gate.evaluate_batches(
        expected_batches, batch, violations, VALIDATION_EXAMPLES
    )
    return ValidationResult(
        *result.select(
            *gate.ROW_COUNT_COLUMNS.values(), "violations", "examples"
        ).first()
    )


def validation_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute the :func:`validate` result as of each timestamp (``as_of``) in a single pass.

    If a kind had no file yet, its row count and the violation count are null and the exit code is 1.
    """
    staging = StagingArea(spark, staging_dir)
    latest_files = _latest_files_per_stamp(staging)

    def assign_as_of_batches(kind: str, records: DataFrame) -> DataFrame:
        stamp_to_batch = latest_files.select(F.col(kind).alias("stamp"), "batch")
        return records.withColumnRenamed("batch", "stamp").join(stamp_to_batch, "stamp")

    kinds = [kind.name for kind in FILE_KINDS]
    staged_dfs = staging.read(staging.stamps()).tables().values()
    batches = _checkpoint_batches(
        Batches(*map(assign_as_of_batches, kinds, staged_dfs))
    )
    violations = checkpoint(quality.quality_violations(batches))
    is_complete = F.concat(*kinds).isNotNull()
    return (
        gate.evaluate_batches(latest_files, batches, violations, VALIDATION_EXAMPLES)
        .join(latest_files, "batch")
        .select(
            F.col("batch").alias("as_of"),
            *[
                F.when(F.col(kind).isNotNull(), F.col(count_column)).alias(count_column)
                for kind, count_column in zip(kinds, gate.ROW_COUNT_COLUMNS.values())
            ],
            F.when(is_complete, F.col("violations")).alias("violations"),
            F.when(is_complete, F.col("violations") - F.size("examples")).alias(
                "unlisted"
            ),
            F.when(is_complete & F.col("passed"), 0).otherwise(1).alias("exit_code"),
        )
    )


def _latest_files_per_stamp(staging: StagingArea) -> DataFrame:
    """Return the latest file timestamp of each kind as of every staged timestamp (``batch``)."""
    stamps_by_kind = [list(staging.files(kind)) for kind in FILE_KINDS]

    def get_latest_stamp(stamps: list[str], as_of: str) -> str | None:
        position = bisect_right(stamps, as_of)
        return stamps[position - 1] if position else None

    rows = [
        (as_of, *(get_latest_stamp(stamps, as_of) for stamps in stamps_by_kind))
        for as_of in staging.stamps()
    ]
    schema = schemas.record(batch=STRING, **{kind.name: STRING for kind in FILE_KINDS})
    return create_small_df(staging.spark, rows, schema)


@discarding_work_tables()
def load_newest(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    loaded_at: datetime | None = None,
    after_step: Callable[[str], None] | None = None,
) -> LogEntry:
    """Load the latest file of each kind as one batch, even if their timestamps differ.

    Raises ``BlockedBatchError`` if the batch fails the quality gate. A missing file or a value of
    the wrong type is also fatal. Reloading the same files leaves the tables unchanged.
    """
    staging = StagingArea(spark, staging_dir)
    stamps = staging.newest_stamps()
    batch_id = BatchId(STAGED, "+".join(dict.fromkeys(stamps)))
    extents = {batch_id: _list_landed_batches(staging).get(batch_id, 0)}
    load = Load(open_warehouse(spark, warehouse_dir), extents, loaded_at)
    batch = _to_single_batch(staging.read_one_of_each(stamps))
    load.gate(STAGED, batch, quality.find_all_violations(batch, load.catalog))
    entries = load.commit(after_step)
    raise_if_blocked(entries)
    return entries[0]


def backfill(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    retry_blocked: bool = False,
    loaded_at: datetime | None = None,
) -> list[LogEntry]:
    """Load every staged batch that is new or has grown, oldest first, validating each separately.

    An incomplete delivery raises an error after the batches that precede it have been loaded.
    """
    staging = StagingArea(spark, staging_dir)
    pending = get_pending_batches(
        open_warehouse(spark, warehouse_dir),
        _list_landed_batches(staging),
        retry_blocked,
    )
    incomplete_stamps = staging.unfinished_stamps()
    ready = takewhile(lambda batch: batch.name not in incomplete_stamps, pending)
    entries = []
    for stamps in chunk_batches({batch: pending[batch] for batch in ready}):
        entries += load_stamps(
            open_warehouse(spark, warehouse_dir), staging, stamps, loaded_at
        )
    staging.require_finished([batch.name for batch in pending])
    return entries


@discarding_work_tables()
def load_stamps(
    edition: Version,
    staging: StagingArea,
    stamps: Mapping[BatchId, int],
    loaded_at: datetime | None = None,
) -> list[LogEntry]:
    """Validate and load the files for ``stamps``, an ordered mapping of batch IDs to extents."""
    load = Load(edition, stamps, loaded_at)
    staged = staging.read(load.names(STAGED))
    position = load.position(STAGED, F.col("batch"))
    batches = _checkpoint_batches(
        staged.map(lambda records: records.withColumn("batch", position))
    )
    load.gate(STAGED, batches, quality.find_all_violations(batches, load.catalog))
    return load.commit()


def _list_landed_batches(staging: StagingArea) -> dict[BatchId, int]:
    extents = delivery.get_batch_sizes(staging.folder, staging.files_by_stamp())
    return {BatchId(STAGED, stamp): extent for stamp, extent in extents.items()}


def _to_single_batch(batches: Batches) -> Batches:
    position = F.lit(1).cast("long")
    return _checkpoint_batches(
        batches.map(lambda records: records.withColumn("batch", position))
    )


def _checkpoint_batches(batches: Batches) -> Batches:
    return Batches(
        *run_concurrently(
            batches.facts.sparkSession, checkpoint, batches.tables().values()
        )
    )
