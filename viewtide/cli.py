"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit code is 0 on success and 1 if a batch was blocked or the input is missing, so that a
scheduler marks the task as failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from viewtide import schemas
from viewtide.jobs import (
    catalog_reports,
    dashboard,
    inbox,
    quarantine,
    relational,
    responses,
    runs,
    staged,
)
from viewtide.jobs.load import BlockedBatchError, raise_if_blocked, read_load_log
from viewtide.plans.registry import QUERIES
from viewtide.session import build_session
from viewtide.settings import CUTOFF
from viewtide.sources import warehouse
from viewtide.sources.editions import ConcurrentWriteError, get_latest_version
from viewtide.sources.jdbc import Database, query
from viewtide.sources.json_files import UnreadableFileError
from viewtide.sources.tables import read_star_schema, read_table, stream_table
from viewtide.streaming import drops, links, loads, monitors

logger = logging.getLogger("viewtide")

MAX_DISPLAY_ROWS = 40
INPUT_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileExistsError,
    FileNotFoundError,
    UnreadableFileError,
)
MONITORS = {
    "latest-counters": monitors.start_latest_counters,
    "daily-views": monitors.start_daily_views,
    "ingest-health": monitors.start_ingest_health,
    "counter-drops": drops.start_counter_drops,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Command parameters map to CLI arguments: positional if required, otherwise options.
ARGUMENTS = {
    "input_dir": {"help": "folder with the landed tables, as <table>.parquet"},
    "data_dir": {"help": "a warehouse, or a folder with <table>.parquet"},
    "history": {"help": "folder with a star schema to start from"},
    "in_place": {
        "action": "store_true",
        "help": "read the history where it is; do not copy it",
    },
    "run": {"type": int, "help": "this run only, whatever became of it before"},
    "inbox_dir": {
        "help": "folder with run_id=<number>/snapshot_date=<YYYY-MM-DD>/<response file>"
    },
    "landing_dir": {
        "help": "folder with run_<number>.json, as JSON Lines or one array of items"
    },
    "reports": {"nargs": "+", "choices": catalog_reports.REPORTS, "metavar": "report"},
    "retry_blocked": {"action": "store_true", "help": "try blocked batches again"},
    "cutoff": {"type": instant},
    "topics": {"nargs": "+"},
    "first": {"type": date.fromisoformat},
    "last": {"type": date.fromisoformat},
    "limit": {"type": int},
    "every": {"help": "keep running, at an interval such as '5 minutes'"},
    "files_per_trigger": {"type": int},
    "monitor": {"choices": MONITORS},
    "name": {"choices": QUERIES, "metavar": "name"},
    "output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
    "bind": {"nargs": 2, "action": "append", "metavar": ("NAME", "VALUE")},
    "published_after": {"type": instant},
    "published_before": {"type": instant},
}

# Options for run-query. Each is forwarded to the query only if explicitly set.
QUERY_OPTIONS = (
    "cutoff",
    "topics",
    "channel",
    "title",
    "video_id",
    "limit",
    "query",
    "language",
    "region",
    "published_after",
    "published_before",
    "model_dir",
    "warehouse_dir",
)


def init(spark, warehouse_dir, history=None, in_place=False):
    """Create any missing warehouse tables."""
    if history and in_place and not get_latest_version(spark, warehouse_dir).tables:
        warehouse.shallow_clone_warehouse(spark, history, warehouse_dir)
    warehouse.create_warehouse(
        spark, warehouse_dir, history and read_star_schema(spark, history)
    )


def discover(spark, input_dir, warehouse_dir, run=None, region=None):
    """Load discovery runs: new videos, initial statistics and topic links."""
    run_types = [schemas.DISCOVERY]
    raise_if_blocked(
        runs.load_runs(spark, input_dir, warehouse_dir, run_types, run, region)
    )


def snapshot(spark, input_dir, warehouse_dir, run=None):
    """Load snapshot runs: the counters of known videos."""
    raise_if_blocked(
        runs.load_runs(spark, input_dir, warehouse_dir, [schemas.SNAPSHOT], run)
    )


def catch_up(spark, input_dir, warehouse_dir, region=None):
    """Load all pending discovery and snapshot runs in order."""
    raise_if_blocked(runs.load_runs(spark, input_dir, warehouse_dir, region=region))


def recover(spark, input_dir, warehouse_dir, retry_blocked=False):
    """Load snapshots from raw JSON responses."""
    raise_if_blocked(
        responses.backfill_responses(spark, input_dir, warehouse_dir, retry_blocked)
    )


def load_inbox(spark, inbox_dir, warehouse_dir, run=None):
    """Load snapshots from the raw response files that have landed so far."""
    reports = inbox.load_inbox(spark, inbox_dir, warehouse_dir, run)
    raise_if_blocked([report.entry for report in reports])


def salvage(spark, input_dir, warehouse_dir):
    """Quarantine the invalid items of blocked snapshot runs and load the valid ones."""
    raise_if_blocked(quarantine.recover_blocked_runs(spark, input_dir, warehouse_dir))


def extract(spark, input_dir, staging_dir, run=None, region=None):
    """Stage the latest discovery run as JSON files."""
    batch_timestamp = staged.extract(spark, input_dir, staging_dir, run, region)
    if batch_timestamp is None:
        raise FileNotFoundError(f"{input_dir} holds no such discovery run")
    logger.info("Staged the batch %s", batch_timestamp)


def validate(spark, staging_dir):
    """Validate the latest staged files without loading them."""
    validation = staged.validate(spark, staging_dir)
    print(validation)
    return validation.exit_code


def load(spark, staging_dir, warehouse_dir):
    """Load the latest staged files."""
    staged.load_newest(spark, staging_dir, warehouse_dir)


def backfill(spark, staging_dir, warehouse_dir, retry_blocked=False):
    """Load all pending staged batches, oldest first."""
    raise_if_blocked(staged.backfill(spark, staging_dir, warehouse_dir, retry_blocked))


def log(spark, warehouse_dir, output=None):
    """Show the load log, newest first."""
    entries = read_load_log(warehouse.open_warehouse(spark, warehouse_dir))
    _present(entries.orderBy("loaded_at", ascending=False), output)


def compact(spark, warehouse_dir):
    """Compact fragmented tables into fewer files and list unreferenced directories."""
    print(*warehouse.compact_warehouse(spark, warehouse_dir).unused_folders(), sep="\n")


def refresh(spark, data_dir, output_dir, cutoff=CUTOFF, topics=None):
    """Publish the dashboard's reports."""
    dashboard.refresh_dashboard(spark, data_dir, output_dir, cutoff, topics)


def check_catalog(spark, warehouse_dir, input_dir, output_dir, reports=None):
    """Publish the catalog search and validation reports for the current warehouse version."""
    report_names = reports or catalog_reports.REPORTS
    published = catalog_reports.publish_catalog_reports(
        spark, warehouse_dir, input_dir, output_dir, report_names
    )
    _present(catalog_reports.summarize_reports(published), None)


def export_db(spark, data_dir):
    """Copy the star schema to the database in spark.viewtide.jdbc.url."""
    relational.export_star(
        read_star_schema(spark, data_dir), Database.from_config(spark)
    )


def import_db(spark, warehouse_dir):
    """Create a warehouse from the star schema in the database in spark.viewtide.jdbc.url."""
    history = relational.import_star(Database.from_config(spark))
    warehouse.create_warehouse(spark, warehouse_dir, history)


def pull_facts(spark, first=None, last=None, output=None):
    """Read a range of days from the database in spark.viewtide.jdbc.url."""
    _present(relational.import_facts(Database.from_config(spark), first, last), output)


def watch_runs(spark, landing_dir, warehouse_dir, every=None, files_per_trigger=None):
    """Load snapshot runs as their files arrive."""
    stream = loads.start_snapshot_stream(
        spark, landing_dir, warehouse_dir, every, files_per_trigger
    )
    stream.awaitTermination()


def watch_staging(
    spark, staging_dir, warehouse_dir, every=None, files_per_trigger=None
):
    """Load staged batches as their files arrive."""
    stream = loads.start_staged_stream(
        spark, staging_dir, warehouse_dir, every, files_per_trigger
    )
    stream.awaitTermination()


def watch_items(
    spark, monitor, input_dir, output_dir, every=None, files_per_trigger=None
):
    """Maintain a monitoring table from the stream of incoming items."""
    items = stream_table(spark, input_dir, "video_items", files_per_trigger)
    MONITORS[monitor](items, output_dir, every).awaitTermination()


def watch_links(
    spark, input_dir, warehouse_dir, output_dir, every=None, files_per_trigger=None
):
    """Emit new topic links derived from incoming search pages and items."""
    pages = stream_table(spark, input_dir, "search_pages", files_per_trigger)
    items = stream_table(spark, input_dir, "video_items", files_per_trigger)
    terms = read_table(spark, input_dir, "search_terms")
    existing_links = read_star_schema(spark, warehouse_dir).links
    links.start_new_links(
        pages, items, terms, existing_links, output_dir, every
    ).awaitTermination()


def show(spark, published_dir, table, output=None):
    """Show a published warehouse, dashboard or streaming output table."""
    _present(get_latest_version(spark, published_dir).read(table), output)


def run_query(spark, name, data_dir, output=None, **options):
    """Run a named query."""
    if unknown := options.keys() - inspect.signature(QUERIES[name]).parameters.keys():
        raise SystemExit(f"{name} takes no {', '.join(sorted(unknown))}")
    _present(QUERIES[name](spark, data_dir, **options), output)


def sql(spark, data_dir, statement, bind=None, output=None):
    """Run SQL over {dim_video}, {fact_video_stats} and {video_topic}, with :name parameters."""
    _present(
        query(
            statement, dict(bind or []), **read_star_schema(spark, data_dir).tables()
        ),
        output,
    )


COMMANDS = (
    init,
    discover,
    snapshot,
    catch_up,
    recover,
    load_inbox,
    salvage,
    extract,
    validate,
    load,
    backfill,
    watch_runs,
    watch_staging,
    watch_items,
    watch_links,
    export_db,
    import_db,
    pull_facts,
    refresh,
    check_catalog,
    run_query,
    sql,
    show,
    log,
    compact,
)


def _present(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, **ARGUMENTS.get(name, {})
    )


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.kind is parameter.VAR_KEYWORD:
            for option in QUERY_OPTIONS:
                _add_option(parser, option, argparse.SUPPRESS)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **ARGUMENTS.get(parameter.name, {}))
        else:
            _add_option(parser, parameter.name, parameter.default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("viewtide", description=__doc__)
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query_list = "\n".join(
        f"{name}: {_get_doc_summary(func)}" for name, func in QUERIES.items()
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
            epilog=query_list if command is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    log_level = arguments.pop("spark_log_level")
    spark = spark or build_session(config={"spark.log.level": log_level})
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return command(spark, **arguments) or 0
    except BlockedBatchError as error:
        logger.error("The quality gate blocked %d batch(es)", len(error.entries))
    except INPUT_ERRORS as error:
        logger.error("%s", error)
    return 1
