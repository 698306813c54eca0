"""Run the batch jobs end to end on a scratch warehouse and read the results back from storage."""

from collections.abc import Collection
from contextlib import suppress
from datetime import UTC, datetime
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.jobs import (
    catalog_reports,
    dashboard,
    inbox,
    quarantine,
    responses,
    runs,
    staged,
)
from viewtide.jobs.drill import run_restart_drill
from viewtide.jobs.load import LOADED, WRITE_STEPS, BlockedBatchError, read_load_log
from viewtide.operators.batches import POSITION_COLUMNS, Batches
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import with_range_slices, with_running_total
from viewtide.operators.responses import deduplicate_pages
from viewtide.plans.reports import STUDIED_TOPICS
from viewtide.plans.workbench import (
    read_video_inventory,
    restore_staging_dir,
    create_scratch_warehouse,
)
from viewtide.reports import inventory
from viewtide.schemas import (
    CATALOG_TABLE,
    COUNTERS,
    FACT_TABLE,
    INT,
    LINK_TABLE,
    LONG,
    STRING,
)
from viewtide.session import run_concurrently, create_small_df, new_work_dir, work_table
from viewtide.sources import warehouse
from viewtide.sources.editions import Draft
from viewtide.sources.inbox import write_pages
from viewtide.sources.staging import StagingArea, union_staged_records
from viewtide.sources.tables import read_staged_records, read_star_schema, read_table

# Use a fixed load timestamp so that merge results are deterministic across runs.
TRIAL_LOAD_TIME = datetime(2026, 7, 1, tzinfo=UTC)


def _create_scratch_draft(spark: SparkSession, data_dir: str) -> Draft:
    return warehouse.open_warehouse(
        spark, create_scratch_warehouse(spark, data_dir)
    ).draft()


def _flatten_staged_records(batches: Batches) -> DataFrame:
    flattened = Batches(
        inventory.with_flat_tags(batches.catalog), batches.facts, batches.links
    )
    return union_staged_records(flattened).withColumnRenamed("batch", "file_stamp")


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new warehouse from history, repeat to check idempotency, and profile its columns."""
    path = new_work_dir(spark, "warehouse")
    history = read_star_schema(spark, data_dir)
    warehouse.create_warehouse(spark, path, history)
    warehouse.create_warehouse(spark, path, history)
    return union_by_name(
        starmap(
            inventory.column_profile, read_star_schema(spark, path).tables().items()
        )
    )


def discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each discovery run; return one row per video in the final catalog."""
    path = create_scratch_warehouse(spark, data_dir)
    runs.load_runs(spark, data_dir, path, [schemas.DISCOVERY])
    return read_video_inventory(spark, path)


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each snapshot run; return the final fact table."""
    path = create_scratch_warehouse(spark, data_dir)
    runs.load_runs(spark, data_dir, path, [schemas.SNAPSHOT])
    return read_star_schema(spark, path).facts


def scheduled_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs in order so that later snapshots include new videos; return the run log."""
    path = create_scratch_warehouse(spark, data_dir)
    runs.load_runs(spark, data_dir, path)
    return read_load_log(warehouse.open_warehouse(spark, path)).select(
        F.col("name").cast("long").alias("run_id"),
        F.col("kind").alias("run_kind"),
        F.col("fact_rows").alias("batch_items"),
        "status",
        "videos_added",
        "facts_added",
        "links_added",
        "views_added",
    )


def discovery_to_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all discovery runs; return the change in publication volume per topic and period."""
    path = create_scratch_warehouse(spark, data_dir)
    runs.load_runs(spark, data_dir, path, [schemas.DISCOVERY])
    return inventory.volume_change(
        read_star_schema(spark, data_dir), read_star_schema(spark, path)
    )


def response_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots from the raw JSON responses; return the recovered facts."""
    path = create_scratch_warehouse(spark, data_dir)
    responses.backfill_responses(spark, data_dir, path)
    return responses.read_recovered_facts(warehouse.open_warehouse(spark, path))


def snapshot_inbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's responses to the inbox in two deliveries, loading it after each one."""
    inbox_dir = new_work_dir(spark, "inbox")
    path = create_scratch_warehouse(spark, data_dir)
    pages = deduplicate_pages(read_table(spark, data_dir, "detail_pages"))
    sliced = with_range_slices(pages, ["run_id", "page_id"])
    pages = work_table(
        with_running_total(sliced, ["run_id"], ["page_id"], F.lit(1), "place")
    )
    load_results = []
    for run_id, run_page_count in sorted(pages.groupBy("run_id").count().collect()):
        in_first_half = F.col("place") <= (run_page_count + 1) // 2
        for delivery, page_filter in enumerate(
            [in_first_half, ~in_first_half], start=1
        ):
            write_pages(
                pages.where((F.col("run_id") == run_id) & page_filter), inbox_dir
            )
            ((entry, n_pages, n_malformed, _),) = inbox.load_inbox(
                spark, inbox_dir, path, run_id
            )
            validation = (entry.fact_rows, entry.violations, entry.status)
            added = (entry.facts_added, entry.views_added)
            load_results.append(
                (run_id, delivery, n_pages, n_malformed, *validation, *added)
            )
    result_schema = schemas.record(
        run_id=LONG,
        delivery=INT,
        pages=LONG,
        unreadable=LONG,
        batch_items=LONG,
        violations=LONG,
        status=STRING,
        facts_added=LONG,
        views_added=LONG,
    )
    return create_small_df(spark, load_results, result_schema)


def blocked_run_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot runs and recover valid items from blocked ones; return per-item outcomes."""
    path = create_scratch_warehouse(spark, data_dir)
    runs.load_runs(spark, data_dir, path, [schemas.SNAPSHOT])
    quarantine.recover_blocked_runs(spark, data_dir, path)
    return quarantine.recovery_outcomes(warehouse.open_warehouse(spark, path), data_dir)


def live_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all discovery runs and publish the catalog reports; return their control totals."""
    path = create_scratch_warehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "catalog-reports")
    runs.load_runs(spark, data_dir, path, [schemas.DISCOVERY])
    published = catalog_reports.publish_catalog_reports(
        spark, path, data_dir, output_dir
    )
    return catalog_reports.summarize_reports(published)


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest discovery run as JSON files; return the staged records' main columns."""
    staging = StagingArea(spark, new_work_dir(spark, "staging"))
    staged.extract(spark, data_dir, staging.folder.path)
    return _flatten_staged_records(staging.read(staging.stamps())).select(
        "file_kind",
        "video_id",
        "title",
        "published_at",
        "duration_sec",
        "default_language",
        "tags",
        "snapshot_date",
        *COUNTERS,
        "topic",
    )


def sink_staged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged records as JSON files by kind and timestamp, then read them back."""
    staging = StagingArea(spark, restore_staging_dir(spark, data_dir))
    return _flatten_staged_records(staging.read(staging.stamps()))


def scan_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input of a staged load: the latest file of each kind, by file name."""
    staging = StagingArea(spark, restore_staging_dir(spark, data_dir))
    return _flatten_staged_records(staging.read_one_of_each(staging.newest_stamps()))


def validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for the latest staged files as of each extract."""
    return staged.validation_history(spark, restore_staging_dir(spark, data_dir))


def staged_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest staged files; return one row per video, unchanged if validation fails."""
    path = create_scratch_warehouse(spark, data_dir)
    with suppress(BlockedBatchError):
        staged.load_newest(spark, restore_staging_dir(spark, data_dir), path)
    return read_video_inventory(spark, path)


def staged_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every staged batch in order; return load metrics per batch."""
    path = create_scratch_warehouse(spark, data_dir)
    staged.backfill(spark, restore_staging_dir(spark, data_dir), path)
    skipped = F.when(
        F.col("status") == LOADED, F.col("fact_rows") - F.col("facts_added")
    )
    return read_load_log(warehouse.open_warehouse(spark, path)).select(
        F.col("name").alias("file_stamp"),
        "status",
        (F.col("dim_rows") + F.col("fact_rows") + F.col("topic_rows")).alias(
            "rows_offered"
        ),
        "videos_added",
        "videos_matched",
        "facts_added",
        skipped.otherwise(0).alias("facts_skipped"),
        "links_added",
    )


def load_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and rerun the staged load after each write step, using one warehouse per step."""
    staging_dir = restore_staging_dir(spark, data_dir)

    def simulate_restart(step: str) -> DataFrame:
        return run_restart_drill(
            spark, staging_dir, create_scratch_warehouse(spark, data_dir), step
        )

    return union_by_name(run_concurrently(spark, simulate_restart, WRITE_STEPS))


def upsert_dim(
    spark: SparkSession, data_dir: str, loaded_at: datetime = TRIAL_LOAD_TIME
) -> DataFrame:
    """Upsert valid staged catalog records, bypassing the quality gate; return the final catalog."""
    draft = _create_scratch_draft(spark, data_dir)
    valid_records = warehouse.filter_valid_catalog_records(
        read_staged_records(spark, data_dir).catalog
    )
    warehouse.upsert_catalog(draft, valid_records, POSITION_COLUMNS, loaded_at)
    return inventory.with_flat_tags(draft.publish().read(CATALOG_TABLE))


def insert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new valid staged facts, bypassing the quality gate; return the final fact table."""
    draft = _create_scratch_draft(spark, data_dir)
    staged_facts = read_staged_records(spark, data_dir).facts
    valid_records = warehouse.filter_valid_fact_records(
        staged_facts, draft.read(CATALOG_TABLE)
    )
    warehouse.insert_new_facts(
        draft, valid_records, POSITION_COLUMNS, origin=F.col("batch")
    )
    return draft.publish().read(FACT_TABLE)


def insert_topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new valid staged links, bypassing the quality gate; return all with ``is_new``."""
    draft = _create_scratch_draft(spark, data_dir)
    staged_links = read_staged_records(spark, data_dir).links
    valid_records = warehouse.filter_valid_link_records(
        staged_links, draft.read(CATALOG_TABLE)
    )
    warehouse.insert_new_links(
        draft, valid_records, POSITION_COLUMNS, origin=F.col("batch")
    )
    links = warehouse.read_with_lineage(draft.publish(), LINK_TABLE)
    return links.select(
        "video_id", "topic", F.col("added_by").isNotNull().alias("is_new")
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, topics: Collection[str] | None = STUDIED_TOPICS
) -> DataFrame:
    """Publish all dashboard reports for the given topics; return row counts and control totals."""
    output_dir = new_work_dir(spark, "dashboard")
    published = dashboard.refresh_dashboard(spark, data_dir, output_dir, topics=topics)
    if published is None:
        return create_small_df(spark, [], dashboard.CONTROL_TOTALS)
    return dashboard.control_totals(published)
