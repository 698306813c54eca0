"""Data quality checks and quality gate results. None of these queries writes to a warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.runs import build_discovery_batches
from viewtide.operators import gate, quality
from viewtide.operators.batches import FACT_RECORDS, LINK_RECORDS
from viewtide.reports import catalog
from viewtide.schemas import DISCOVERY
from viewtide.session import checkpoint
from viewtide.sources.tables import read_catalog, read_staged_records, read_table

logger = logging.getLogger(__name__)


def _rename_batch_to_file_stamp(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("batch", "file_stamp")


def _check_rule(spark: SparkSession, data_dir: str, rule: quality.Rule) -> DataFrame:
    return _rename_batch_to_file_stamp(
        quality.find_rule_violations(read_staged_records(spark, data_dir), [rule])
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged catalog records with a missing id or publication time."""
    return _check_rule(spark, data_dir, quality.REQUIRED_FIELDS)


def check_views_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts with a null view count."""
    return _check_rule(spark, data_dir, quality.VIEWS_PRESENT)


def check_counts_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative counters in staged facts."""
    return _check_rule(spark, data_dir, quality.COUNTS_NON_NEGATIVE)


def check_duration_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative durations in staged catalog records."""
    return _check_rule(spark, data_dir, quality.DURATION_NON_NEGATIVE)


def check_topics_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged topic links whose topic is missing or not allowed."""
    return _check_rule(spark, data_dir, quality.TOPIC_ALLOWED)


def check_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts with a duplicate video id and snapshot date within their batch."""
    return _rename_batch_to_file_stamp(
        quality.find_duplicate_snapshots(read_staged_records(spark, data_dir))
    )


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts with no matching catalog record in their batch."""
    return _rename_batch_to_file_stamp(
        quality.find_orphans(read_staged_records(spark, data_dir), [FACT_RECORDS])
    )


def check_orphan_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged topic links with no matching catalog record in their batch."""
    return _rename_batch_to_file_stamp(
        quality.find_orphans(read_staged_records(spark, data_dir), [LINK_RECORDS])
    )


def all_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quality rule violations across all staged batches."""
    return _rename_batch_to_file_stamp(
        quality.quality_violations(read_staged_records(spark, data_dir))
    )


def check_table_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find staged values that violate the warehouse's type, length or key constraints."""
    return catalog.unstorable_values(
        read_catalog(spark, warehouse_dir or data_dir), data_dir
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each type in every staged batch."""
    return _rename_batch_to_file_stamp(
        gate.count_batch_rows(read_staged_records(spark, data_dir))
    )


def snapshot_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find violations that block snapshot runs. Only videos in the catalog are checked."""
    return catalog.snapshot_violations(
        read_catalog(spark, warehouse_dir or data_dir), data_dir
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate result for each discovery run and log the first violations of failed runs."""
    items = read_table(spark, data_dir, "video_items").where(
        F.col("run_kind") == DISCOVERY
    )
    runs = items.select(F.col("run_id").alias("batch")).distinct()
    batches = build_discovery_batches(spark, data_dir, None, F.col("run_id"))
    violations = checkpoint(quality.find_discovery_violations(batches))
    results = checkpoint(gate.evaluate_batches(runs, batches, violations))
    for run in sorted(results.where(~F.col("passed")).collect()):
        report = gate.describe_violations(
            f"{DISCOVERY}/{run.batch}", run.violations, run.examples
        )
        logger.warning("%s", report)
    return results.select(
        F.col("batch").alias("run_id"),
        *gate.ROW_COUNT_COLUMNS.values(),
        *gate.VIOLATION_COUNT_COLUMNS,
        "passed",
    )
