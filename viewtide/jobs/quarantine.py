"""Recover valid readings from blocked snapshot runs, since past days cannot be collected again."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.text import joined
from viewtide.jobs.load import (
    BLOCKED,
    BatchId,
    Load,
    LogEntry,
    chunk_batches,
    get_batch_statuses,
    read_load_log,
    get_pending_batches,
)
from viewtide.jobs.runs import list_landed_runs, get_run_ids
from viewtide.operators import quality
from viewtide.operators.batches import Batches, extract_item_readings
from viewtide.operators.normalize import deduplicate_items
from viewtide.schemas import CATALOG_TABLE, COUNTERS, FACT_TABLE, SNAPSHOT
from viewtide.session import discarding_work_tables, work_table
from viewtide.sources.editions import Version
from viewtide.sources.tables import read_table
from viewtide.sources.warehouse import open_warehouse, read_with_lineage

RECOVERY = "recovery"
QUARANTINE_TABLE = "quarantined_items"


@discarding_work_tables()
def recover_blocked_runs(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    loaded_at: datetime | None = None,
) -> list[LogEntry]:
    """Load the snapshot runs that are logged as blocked, excluding their invalid items.

    Invalid items are deduplicated and written uncorrected to ``quarantined_items``, with their raw
    counters and the ``rules`` they violate. The remaining items go through the usual quality gate,
    and any missing facts are inserted. These batches are logged under the kind ``recovery``.
    """
    version = open_warehouse(spark, warehouse_dir)
    landed = list_landed_runs(spark, input_dir, [SNAPSHOT])
    statuses = get_batch_statuses(version, landed)
    blocked = {
        BatchId(RECOVERY, run.name): extent
        for run, extent in landed.items()
        if statuses.get(run) == BLOCKED
    }
    entries = []
    for runs in chunk_batches(get_pending_batches(version, blocked)):
        load = Load(open_warehouse(spark, warehouse_dir), runs, loaded_at)
        items = _read_known_video_items(
            input_dir, load.catalog, get_run_ids(load, RECOVERY)
        )
        readings = work_table(
            extract_item_readings(items, load.position(RECOVERY, F.col("run_id")))
        )
        violations = work_table(
            quality.quality_violations(Batches.of_readings(readings))
            .groupBy("row_id")
            .agg(joined(F.sort_array(F.collect_set("rule")), ",").alias("rules"))
        )
        invalid_items = items.join(
            violations.withColumnRenamed("row_id", "item_id"), "item_id"
        )
        quarantined = deduplicate_items(
            invalid_items, "run_id", "snapshot_date", "statistics", "rules"
        )
        if QUARANTINE_TABLE in load.draft.tables:
            existing = load.draft.read(QUARANTINE_TABLE)
            quarantined = quarantined.join(existing, "item_id", "left_anti")
        load.draft.append(QUARANTINE_TABLE, quarantined)

        valid_batches = Batches.of_readings(
            work_table(readings.join(violations, "row_id", "left_anti"))
        )
        load.gate(RECOVERY, valid_batches, quality.quality_violations(valid_batches))
        entries += load.commit()
    return entries


def recovery_outcomes(version: Version, input_dir: str) -> DataFrame:
    """Return each item of the recovered runs with its ``outcome``: quarantined, added or present."""
    recovered_runs = (
        read_load_log(version)
        .where(F.col("kind") == RECOVERY)
        .select("name")
        .distinct()
    )
    run_ids = [int(row.name) for row in recovered_runs.collect()]
    items = _read_known_video_items(input_dir, version.read(CATALOG_TABLE), run_ids)
    readings = extract_item_readings(items, F.col("run_id"))
    readings = readings.withColumnsRenamed({"row_id": "item_id", "batch": "run_id"})
    if run_ids:
        violated_rules = version.read(QUARANTINE_TABLE).select("item_id", "rules")
        readings = readings.join(violated_rules, "item_id", "left").fillna(
            {"rules": ""}
        )
    else:
        readings = readings.withColumn("rules", F.lit(""))
    added_facts = read_with_lineage(version, FACT_TABLE).where(
        F.col("added_by").startswith(RECOVERY)
    )
    outcome = (
        F.when(F.col("rules") != "", "quarantined")
        .when(F.col("added_by") == F.concat(F.lit(f"{RECOVERY}/"), "run_id"), "added")
        .otherwise("present")
    )
    join_keys = ["video_id", "snapshot_date"]
    return readings.join(
        added_facts.select(*join_keys, "added_by"), join_keys, "left"
    ).select(
        "item_id", "run_id", *join_keys, *COUNTERS, "rules", outcome.alias("outcome")
    )


def _read_known_video_items(
    input_dir: str, catalog: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    items = read_table(catalog.sparkSession, input_dir, "video_items")
    run_items = items.where(
        (F.col("run_kind") == SNAPSHOT) & F.col("run_id").isin(run_ids)
    )
    return run_items.join(
        catalog.select(F.col("video_id").alias("id")), "id", "left_semi"
    )
