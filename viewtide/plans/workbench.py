"""Scratch warehouses and staging directories for testing loads without modifying source tables."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.reports.inventory import video_inventory
from viewtide.session import new_work_dir
from viewtide.sources.staging import StagingArea
from viewtide.sources.tables import read_staged_records, read_star_schema
from viewtide.sources.warehouse import shallow_clone_warehouse


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Shallow-clone the star schema in ``data_dir`` into a new warehouse and return its path."""
    return shallow_clone_warehouse(
        spark, data_dir, new_work_dir(spark, "warehouse")
    ).root.path


def restore_staging_dir(spark: SparkSession, data_dir: str) -> str:
    """Write the records archived in ``data_dir`` to a new staging directory and return its path."""
    staging_dir = new_work_dir(spark, "staging")
    StagingArea(spark, staging_dir).write(read_staged_records(spark, data_dir))
    return staging_dir


def read_video_inventory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read a warehouse's video inventory, dropping the non-deterministic ``first_seen_at``."""
    return video_inventory(read_star_schema(spark, warehouse_dir)).drop("first_seen_at")
