"""The checks that stand between a batch and the warehouse.

Quality rules say what good data is. Constraints say what the warehouse's column types, lengths
and keys can hold, since Parquet enforces none of them. Every check returns violations, one row
per record, rule and field, and none stops early:

    batch, table_name, row_id, rule, field, video_id, value
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.parsing import overflows_int, parse_date, parse_instant
from viewtide.functions.text import is_filled
from viewtide.operators.batches import (
    CATALOG_RECORDS,
    FACT_RECORDS,
    LINK_RECORDS,
    RECORD_TABLES,
    Batches,
)
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.merge import union_by_name
from viewtide.schemas import COUNTERS
from viewtide.session import work_table
from viewtide.settings import TOPICS

# The most code points that each limited text column of the warehouse holds.
MAX_LENGTHS = {
    "video_id": 20,
    "channel_id": 30,
    "category_id": 5,
    "definition": 2,
    "default_language": 10,
    "region": 5,
    "topic": 20,
}


class Rule(NamedTuple):
    """A test of single values. It applies to each of ``fields`` that one of ``tables`` has."""

    name: str
    fields: tuple[str, ...]
    is_broken: Callable[[Column], Column]
    tables: tuple[str, ...] = RECORD_TABLES


def _parseable_rule(field: str, parse: Callable[[Column], Column]) -> Rule:
    return Rule(
        "unreadable", (field,), lambda text: text.isNotNull() & parse(text).isNull()
    )


def _max_length_rule(field: str) -> Rule:
    return Rule("too_long", (field,), lambda text: F.length(text) > MAX_LENGTHS[field])


REQUIRED_FIELDS = Rule(
    "required",
    ("video_id", "published_at"),
    lambda text: ~is_filled(text),
    (CATALOG_RECORDS,),
)
# Likes can be hidden and comments turned off, but every public video has a view count.
VIEWS_PRESENT = Rule("views_missing", ("view_count",), F.isnull)
COUNTS_NON_NEGATIVE = Rule("negative", COUNTERS, lambda number: number < 0)
DURATION_NON_NEGATIVE = Rule("negative", ("duration_sec",), lambda number: number < 0)
TOPIC_ALLOWED = Rule(
    "topic", ("topic",), lambda topic: topic.isNull() | ~topic.isin(*TOPICS)
)

QUALITY_RULES = (
    REQUIRED_FIELDS,
    VIEWS_PRESENT,
    COUNTS_NON_NEGATIVE,
    DURATION_NON_NEGATIVE,
    TOPIC_ALLOWED,
)
# Readings from plain files have typed dates, but nothing promises that they have one.
READING_RULES = (*QUALITY_RULES, Rule("not_null", ("snapshot_date",), F.isnull))
CONSTRAINT_RULES = (
    *map(_max_length_rule, MAX_LENGTHS),
    Rule("not_null", ("video_id", "published_at", "snapshot_date", "topic"), F.isnull),
    _parseable_rule("published_at", parse_instant),
    _parseable_rule("snapshot_date", parse_date),
    Rule("overflow", ("duration_sec",), overflows_int),
)
UNKNOWN_VIDEO = "unknown_video"
CONSTRAINT_NAMES = sorted({rule.name for rule in CONSTRAINT_RULES} | {UNKNOWN_VIDEO})


def _violation_columns(rule: str, field: str) -> list[Column]:
    return [
        F.lit(rule).alias("rule"),
        F.lit(field).alias("field"),
        F.col("video_id"),
        F.col(field).cast("string").alias("value"),
    ]


def _select_violations(records: DataFrame, table: str, *finding: Column) -> DataFrame:
    return records.select("batch", F.lit(table).alias("table_name"), "row_id", *finding)


def find_rule_violations(batches: Batches, rules: Sequence[Rule]) -> DataFrame:
    """The violations of any number of rules, in one pass over each table and with no shuffle."""
    found = []
    for table, records in batches.tables().items():
        tests = [
            (
                rule.is_broken(F.col(field)),
                F.struct(*_violation_columns(rule.name, field)),
            )
            for rule in rules
            for field in rule.fields
            if table in rule.tables and field in records.columns
        ]
        if tests:
            suspects = records.where(reduce(or_, (broken for broken, _ in tests)))
            findings = F.array_compact(F.array(*(F.when(*test) for test in tests)))
            found.append(_select_violations(suspects, table, F.inline(findings)))
    return union_by_name(found)


def find_duplicate_snapshots(batches: Batches) -> DataFrame:
    """Facts that repeat the video and day of an earlier one in their batch; null equals null."""
    keyed = batches.facts.withColumn(
        "key", F.struct("batch", "video_id", "snapshot_date")
    )
    # Repeated keys are normally few. Once stored their size is known, and the facts can be
    # matched with them without a second shuffle.
    repeated = work_table(
        keyed.groupBy("key")
        .agg(F.min("row_id").alias("first_row"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    later = keyed.join(repeated, "key").where(F.col("row_id") > F.col("first_row"))
    return _select_violations(
        later, FACT_RECORDS, *_violation_columns("duplicate", "snapshot_date")
    )


def find_orphans(
    batches: Batches, tables: Iterable[str] = (FACT_RECORDS, LINK_RECORDS)
) -> DataFrame:
    """Facts and links whose video has no catalog record in their batch; null equals null."""
    key = F.struct("batch", "video_id").alias("key")
    finding = _violation_columns("orphan", "video_id")
    referring = union_by_name(
        _select_violations(batches.tables()[table], table, *finding) for table in tables
    )
    described = batches.catalog.select(key).distinct()
    return skew_aware_join(
        referring.select("*", key), described, ["key"], "left_anti"
    ).drop("key")


def _find_unknown_videos(orphaned: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        orphaned.where(F.col("video_id").isNotNull())
        .join(catalog.select("video_id"), "video_id", "left_anti")
        .withColumn("rule", F.lit(UNKNOWN_VIDEO))
    )


def quality_violations(
    batches: Batches, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Everything the quality rules find. Batches of readings have no orphans to look for."""
    found = [find_rule_violations(batches, rules), find_duplicate_snapshots(batches)]
    return union_by_name(
        found if batches.catalog is None else [*found, find_orphans(batches)]
    )


def constraint_violations(batches: Batches, catalog: DataFrame) -> DataFrame:
    """Everything that a warehouse with this ``catalog`` could not store."""
    unknown = _find_unknown_videos(find_orphans(batches), catalog)
    return union_by_name([find_rule_violations(batches, CONSTRAINT_RULES), unknown])


def find_all_violations(batches: Batches, catalog: DataFrame) -> DataFrame:
    """Quality and constraint violations together, sharing their passes over the records."""
    orphaned = find_orphans(batches)
    return union_by_name(
        [
            find_rule_violations(batches, QUALITY_RULES + CONSTRAINT_RULES),
            find_duplicate_snapshots(batches),
            orphaned,
            _find_unknown_videos(orphaned, catalog),
        ]
    )


def find_discovery_violations(batches: Batches) -> DataFrame:
    """:func:`all_violations` for batches in which one item gave all three kinds of record.

    Such facts and links always have their catalog record, so the joins for orphans are spared.
    """
    values = find_rule_violations(batches, QUALITY_RULES + CONSTRAINT_RULES)
    return union_by_name([values, find_duplicate_snapshots(batches)])
