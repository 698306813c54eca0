"""Alerts for decreasing view counts, corrected when readings arrive late.

Each video's readings form a linked list in the ``chain`` table, partitioned by day: each row (link)
holds a reading and its predecessor. Inserting in-order readings requires only the video's *head*,
its latest reading so far. A late reading requires the partitions from its day up to its successor,
whose link also identifies the predecessor. Only changed links, heads and alerts are written.

The chain is stored in a table rather than in Spark state, where a video's entire history would be
a single value that one task rewrites for every new reading.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.dates import utc_date
from viewtide.operators.merge import union_by_name
from viewtide.operators.normalize import ITEM_ORDER, filter_valid_view_readings
from viewtide.operators.ordering import (
    is_last_in_slice,
    apply_ordered_by_key,
    with_previous,
)
from viewtide.session import work_table
from viewtide.sources.editions import Draft, get_latest_version
from viewtide.streaming.runner import make_batch_handler, start

ALERTS = "counter_drops"
HEADS = "heads"
CHAIN = "chain"

_BY_DAY_AND_VIDEO = {"partition_by": ["day"], "sort_by": ["video_id"]}


def start_counter_drops(
    items: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``counter_drops``: readings with fewer views than the video's previous reading."""
    # Structs compare field by field, so readings are ordered by fetch time and then by item id.
    reading = F.struct(*ITEM_ORDER, "view_count").alias("reading")
    readings = filter_valid_view_readings(items, "fetched_at").select(
        "video_id", reading
    )
    links = _with_reading_day(readings.withColumn("previous", F.col("reading")))
    tables = {ALERTS: _select_alert_columns(links), HEADS: readings, CHAIN: links}
    return start(
        readings,
        ALERTS,
        root,
        make_batch_handler(root, _merge_into_chain, tables),
        every,
    )


def read_counter_drops(spark: SparkSession, root: str) -> DataFrame:
    """Read the currently active alerts."""
    return get_latest_version(spark, root).read(ALERTS)


def _merge_into_chain(draft: Draft, rows: DataFrame) -> None:
    rows = work_table(rows)
    heads = (
        draft.read(HEADS).join(rows, "video_id", "left_semi").toDF("video_id", "head")
    )
    incoming = work_table(
        rows.join(heads, "video_id", "left").where(
            ~F.col("reading").eqNullSafe(F.col("head"))
        )
    )
    late_readings = incoming.where(F.col("reading") < F.col("head"))
    old_heads = (
        incoming.select("video_id", F.col("head").alias("reading")).dropna().distinct()
    )
    existing_dfs = [old_heads, *_read_adjacent_readings(draft, late_readings)]
    new_readings = incoming.select("video_id", "reading", F.lit(True).alias("is_new"))
    readings = union_by_name([new_readings, *existing_dfs]).dropna(subset="reading")
    updated_links = work_table(
        apply_ordered_by_key(readings, "video_id", ["reading"], _changed_links)
    )

    is_drop = F.coalesce(F.col("view_count") < F.col("previous_views"), F.lit(False))
    alerts = _select_alert_columns(updated_links, "was_known").where(
        is_drop | F.col("was_known")
    )
    draft.patch(ALERTS, alerts, ["item_id"], removed=~is_drop)
    # max() over structs uses a sort-based aggregate, so limit its input to the possible heads.
    head_candidates = union_by_name(
        [old_heads, updated_links.where("is_last").select("video_id", "reading")]
    )
    latest_reading = F.max("reading").alias("reading")
    draft.patch(
        HEADS, head_candidates.groupBy("video_id").agg(latest_reading), ["video_id"]
    )
    draft.append(
        CHAIN,
        _with_reading_day(updated_links.drop("was_known", "is_last")),
        **_BY_DAY_AND_VIDEO,
    )
    draft.merge_small_folders(CHAIN, **_BY_DAY_AND_VIDEO)


def _read_adjacent_readings(draft: Draft, late_readings: DataFrame) -> list[DataFrame]:
    """Return stored readings that include the predecessor and successor of every late reading.

    Partitions after the last late reading are scanned in date ranges that double in size, until
    every late reading has a successor.
    """
    reading_day = utc_date("reading.fetched_at")
    head_day = utc_date("head.fetched_at")
    start_day, end_day, max_head_day = late_readings.agg(
        F.min(reading_day), F.max(reading_day), F.max(head_day)
    ).first()
    if start_day is None:
        return []
    unresolved = work_table(
        late_readings.groupBy("video_id").agg(F.max("reading").alias("last_late"))
    )
    adjacent_dfs, step = [], timedelta(days=1)
    while start_day <= max_head_day and not unresolved.isEmpty():
        end_day = end_day + min(step, max_head_day - end_day)
        links_in_range = draft.read(CHAIN).where(
            F.col("day").between(start_day, end_day)
        )
        links = work_table(links_in_range.join(unresolved, "video_id"))
        endpoints = F.explode(F.array("reading", "previous")).alias("reading")
        adjacent_dfs.append(links.select("video_id", endpoints))
        successors = links.where(F.col("reading") > F.col("last_late"))
        unresolved = work_table(unresolved.join(successors, "video_id", "left_anti"))
        start_day = end_day + timedelta(days=1)
        step = 2 * step
    return adjacent_dfs


def _changed_links(readings: DataFrame) -> DataFrame:
    """Return the links in which the reading or its predecessor is new.

    Other links are left unchanged, since the input may omit readings between their endpoints. A
    redelivered reading appears as both new and existing, and is deduplicated into a single link.
    """
    is_new = F.col("is_new").isNotNull()
    flagged = (
        readings.groupBy(*readings.drop("is_new").columns)
        .agg(F.bool_or(is_new).alias("is_new"), F.bool_or(~is_new).alias("was_known"))
        .withColumn("marked", F.struct("reading", "is_new"))
    )
    return (
        with_previous(flagged, ["video_id"], ["reading"], "marked", "before")
        .withColumn("is_last", is_last_in_slice(flagged, ["video_id"], ["reading"]))
        .where(F.col("is_new") | F.col("before.is_new"))
        .withColumn("previous", F.col("before.reading"))
        .select("video_id", "reading", "previous", "was_known", "is_last")
    )


def _with_reading_day(links: DataFrame) -> DataFrame:
    return links.withColumn("day", utc_date("reading.fetched_at"))


def _select_alert_columns(links: DataFrame, *extra_columns: str) -> DataFrame:
    return links.select(
        "reading.item_id",
        "video_id",
        "reading.fetched_at",
        "reading.view_count",
        F.col("previous.view_count").alias("previous_views"),
        *extra_columns,
    )
