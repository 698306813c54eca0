"""Recovery drill: inject a failure into a staged load, inspect the warehouse and retry the load."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.load import WRITE_STEPS, BlockedBatchError
from viewtide.jobs.staged import load_newest
from viewtide.reports.inventory import find_orphan_video_ids, table_totals
from viewtide.sources.tables import read_star_schema


class InjectedLoadFailure(Exception):
    """Raised by the drill to simulate a failure during a load."""


def run_restart_drill(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, stop_after: str
) -> DataFrame:
    """Load the latest staged files, fail once after the ``stop_after`` write step, then retry.

    Returns one row with the number of new orphan video IDs visible to readers before the retry,
    and the final table totals. A batch blocked by the quality gate leaves the totals unchanged.
    """
    if stop_after not in WRITE_STEPS:
        raise ValueError(f"stop_after must be one of {WRITE_STEPS}")

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise InjectedLoadFailure(step)

    initial_star = read_star_schema(spark, warehouse_dir)
    with suppress(InjectedLoadFailure, BlockedBatchError):
        load_newest(spark, staging_dir, warehouse_dir, after_step=inject_failure)
    new_orphan_count = (
        find_orphan_video_ids(read_star_schema(spark, warehouse_dir))
        .exceptAll(find_orphan_video_ids(initial_star))
        .count()
    )
    with suppress(BlockedBatchError):
        load_newest(spark, staging_dir, warehouse_dir)
    return table_totals(read_star_schema(spark, warehouse_dir)).select(
        F.lit(stop_after).alias("stopped_after"),
        F.lit(new_orphan_count).cast("long").alias("orphans_at_stop"),
        "*",
    )
