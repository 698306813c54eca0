"""Shared load logic: validate batches, write the valid ones, log every batch and publish.

The three tables and the load log are published atomically. A load that fails at any point therefore
changes nothing, and rerunning it produces the same tables and the same log as an uninterrupted
load.

The log records each batch's *extent*: its landed size, in any unit that increases as data arrives.
A batch that has grown since its last load is reprocessed, so loading it too early loses no data.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import UTC, date, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.operators import gate
from viewtide.operators.batches import POSITION_COLUMNS, Batches
from viewtide.operators.merge import union_by_name
from viewtide.schemas import CATALOG_TABLE, TIMESTAMP, LONG, STRING, STRING_ARRAY
from viewtide.session import create_small_df
from viewtide.sources import warehouse
from viewtide.sources.editions import Version

logger = logging.getLogger(__name__)

LOADED = "loaded"
BLOCKED = "blocked"
WRITE_STEPS = ("catalog", "facts", "links")

# Larger backlogs are split across several loads, so a failure loses at most one load's work.
MAX_BATCHES_PER_LOAD = 64

LOG_TABLE = "load_log"
LOG_SCHEMA = schemas.record(
    kind=STRING,
    name=STRING,
    status=STRING,
    loaded_at=TIMESTAMP,
    dim_rows=LONG,
    fact_rows=LONG,
    topic_rows=LONG,
    violations=LONG,
    examples=STRING_ARRAY,
    videos_added=LONG,
    videos_matched=LONG,
    facts_added=LONG,
    views_added=LONG,
    links_added=LONG,
    extent=LONG,
)


class BatchId(NamedTuple):
    """The key of a batch in the load log, such as ``("snapshot", "14")``."""

    kind: str
    name: str

    def __str__(self) -> str:
        return f"{self.kind}/{self.name}"


@dataclass
class LogEntry:
    """A row of the load log, describing one attempt to load one batch."""

    kind: str
    name: str
    status: str
    loaded_at: datetime
    dim_rows: int
    fact_rows: int
    topic_rows: int
    violations: int
    examples: list[str] = field(default_factory=list)
    videos_added: int = 0
    videos_matched: int = 0
    facts_added: int = 0
    views_added: int = 0
    links_added: int = 0
    extent: int | None = None

    def __str__(self) -> str:
        prefix = f"{BatchId(self.kind, self.name)} {self.status}"
        if self.status == BLOCKED:
            return gate.describe_violations(prefix, self.violations, self.examples)
        return (
            f"{prefix}: {self.videos_added} videos, {self.facts_added} facts"
            f" and {self.links_added} links added"
        )


class BlockedBatchError(ValueError):
    """Batches failed the quality gate. ``entries`` holds their violation counts and examples."""

    def __init__(self, entries: Sequence[LogEntry]):
        super().__init__("\n".join(map(str, entries)))
        self.entries = list(entries)


def raise_if_blocked(entries: Sequence[LogEntry]) -> None:
    if blocked := [entry for entry in entries if entry.status == BLOCKED]:
        raise BlockedBatchError(blocked)


def read_load_log(version: Version) -> DataFrame:
    """Read the warehouse's load log, or return an empty DataFrame if it does not exist yet."""
    if LOG_TABLE not in version.tables:
        return create_small_df(version.spark, [], LOG_SCHEMA)
    return version.read(LOG_TABLE, LOG_SCHEMA)


def get_batch_statuses(
    version: Version, landed: Mapping[BatchId, int]
) -> dict[BatchId, str]:
    """Return the status of each batch that was already attempted at its full ``landed`` size."""
    if LOG_TABLE not in version.tables or not landed:
        return {}
    rows = ((*batch, extent) for batch, extent in landed.items())
    landed_df = create_small_df(
        version.spark, rows, schemas.record(kind=STRING, name=STRING, landed=LONG)
    )
    status_df = (
        read_load_log(version)
        .join(landed_df, ["kind", "name"])
        .where(F.coalesce("extent", "landed") >= F.col("landed"))
        .groupBy("kind", "name")
        .agg(F.when(F.bool_or(F.col("status") == LOADED), LOADED).otherwise(BLOCKED))
    )
    return {BatchId(kind, name): status for kind, name, status in status_df.collect()}


def get_pending_batches(
    version: Version, landed: Mapping[BatchId, int], retry_blocked: bool = False
) -> dict[BatchId, int]:
    """Return the new or grown ``landed`` batches, plus the blocked ones if ``retry_blocked``."""
    statuses = get_batch_statuses(version, landed)
    skip_statuses = {LOADED} if retry_blocked else {LOADED, BLOCKED}
    return {
        batch: extent
        for batch, extent in landed.items()
        if statuses.get(batch) not in skip_statuses
    }


def chunk_batches(batches: Mapping[BatchId, int]) -> Iterator[dict[BatchId, int]]:
    """Split the batches, in order, into chunks of at most ``MAX_BATCHES_PER_LOAD``."""
    return map(dict, batched(batches.items(), MAX_BATCHES_PER_LOAD))


class Load:
    """An atomic load of up to ``MAX_BATCHES_PER_LOAD`` batches, given in order with their extents.

    Records reference their batch by its position in the load; see :meth:`position`. Validate every
    batch with :meth:`gate`, then call :meth:`commit`.
    """

    def __init__(
        self,
        version: Version,
        extents: Mapping[BatchId, int],
        loaded_at: datetime | None = None,
    ):
        if len(extents) > MAX_BATCHES_PER_LOAD:
            raise ValueError(f"One load takes at most {MAX_BATCHES_PER_LOAD} batches")
        self.spark = version.spark
        self.ids = list(extents)
        self.loaded_at = loaded_at or datetime.now(UTC)
        self.catalog = version.read(CATALOG_TABLE)
        self.draft = version.draft()
        self.accepted: Batches | None = None
        self._extents = extents
        self._days: set[date] = set()
        self._entries: dict[str, LogEntry] = {}

    def names(self, kind: str) -> list[str]:
        """Return the names of this load's batches of the given kind."""
        return [batch.name for batch in self.ids if batch.kind == kind]

    def position(self, kind: str, name: Column) -> Column:
        """Map a batch name to its 1-based ``batch`` position, or 0 if it is not in this load."""
        label = F.concat(F.lit(f"{kind}/"), name.cast("string"))
        return F.array_position(self._labels(), label)

    def gate(self, kind: str, batches: Batches, violations: DataFrame) -> None:
        """Validate the batches of one kind and accept the records of those without violations.

        Pass materialized ``batches``, not a lazy plan, so the rows written are the rows validated.
        """
        batch_stats = {
            row.batch: row
            for row in gate.aggregate_batch_stats(batches, violations).collect()
        }
        examples = {}
        if blocked := [
            position for position, stats in batch_stats.items() if stats.violations
        ]:
            examples = dict(
                gate.examples(violations.where(F.col("batch").isin(blocked))).collect()
            )
        passed = []
        count_columns = [*gate.ROW_COUNT_COLUMNS.values(), "violations"]
        for position, batch in enumerate(self.ids, start=1):
            if batch.kind != kind:
                continue
            stats = batch_stats.get(position)
            self._entries[str(batch)] = LogEntry(
                *batch,
                BLOCKED if position in blocked else LOADED,
                self.loaded_at,
                *(stats[column] if stats else 0 for column in count_columns),
                examples.get(position, []),
                extent=self._extents[batch],
            )
            if position not in blocked:
                passed.append(position)
                self._days.update(stats.days if stats else ())
        if passed:
            valid_batches = batches.map(
                lambda records: records.where(F.col("batch").isin(passed))
            )
            self.accepted = (
                valid_batches
                if self.accepted is None
                else self.accepted.union(valid_batches)
            )

    def commit(self, after_step: Callable[[str], None] | None = None) -> list[LogEntry]:
        """Write the catalog, facts, links and log, then publish. Return the new log entries.

        ``after_step`` is called with the name of each step in ``WRITE_STEPS`` as it completes.
        """
        if self.accepted is not None:
            for metric in self._write(
                self.accepted, after_step or logger.debug
            ).collect():
                setattr(self._entries[metric.added_by], metric.figure, metric.amount)
        entries = [self._entries[str(batch)] for batch in self.ids]
        log_df = create_small_df(self.spark, map(astuple, entries), LOG_SCHEMA)
        self.draft.append(LOG_TABLE, log_df.coalesce(1))
        self.draft.tables[LOG_TABLE].schema = LOG_SCHEMA.jsonValue()
        self.draft.merge_small_folders(LOG_TABLE)
        self.draft.publish()
        for entry in entries:
            logger.log(
                logging.INFO if entry.status == LOADED else logging.WARNING, "%s", entry
            )
        return entries

    def _write(self, records: Batches, after_step: Callable[[str], None]) -> DataFrame:
        """Write the records and return per-batch metrics as (added_by, figure, amount) rows."""
        label = F.element_at(self._labels(), F.col("batch").cast("int"))
        metrics = []
        if records.catalog is not None:
            merged = warehouse.upsert_catalog(
                self.draft, records.catalog, POSITION_COLUMNS, self.loaded_at
            )
            metrics.append(_catalog_changes(merged, label))
        after_step("catalog")

        # A validated batch has no conflicting rows for a key, so ordering by batch is sufficient.
        facts = warehouse.insert_new_facts(
            self.draft, records.facts, ["batch"], label, self._days
        )
        total_views = F.try_sum("view_count")
        metrics.append(
            _aggregate_metrics(facts, facts_added=F.count("*"), views_added=total_views)
        )
        after_step("facts")

        if records.links is not None:
            links = warehouse.insert_new_links(
                self.draft, records.links, ["batch"], label
            )
            metrics.append(_aggregate_metrics(links, links_added=F.count("*")))
        after_step("links")
        return union_by_name(metrics)

    def _labels(self) -> Column:
        return F.lit([str(batch) for batch in self.ids])


def _catalog_changes(merged: DataFrame, label: Column) -> DataFrame:
    """Count added and matched videos per batch. Only a new video's first batch counts as adding it."""
    exploded = merged.withColumn("batch", F.explode("batches")).withColumn(
        "added_by", label
    )
    is_new = ~F.col("was_stored") & (F.col("batch") == F.array_min("batches"))
    return _aggregate_metrics(
        exploded, videos_added=F.count_if(is_new), videos_matched=F.count_if(~is_new)
    )


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals = df.groupBy("added_by").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return totals.unpivot("added_by", list(aggregates), "figure", "amount")
