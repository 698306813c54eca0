"""Live figures over arriving items, with no gate: latest counters, daily totals and faults.

``items`` is a streaming DataFrame with the layout of ``schemas.VIDEO_ITEMS``, from any source.
Each stream publishes under a folder of its own.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.text import is_filled
from viewtide.operators.merge import first_per_key, last_per_key, union_by_name
from viewtide.operators.normalize import (
    ITEM_ORDER,
    counter_columns,
    filter_with_video_id,
    filter_valid_view_readings,
)
from viewtide.schemas import COUNTERS
from viewtide.session import work_table
from viewtide.sources.editions import Draft, get_latest_version
from viewtide.streaming.runner import make_batch_handler, start

LATEST_COUNTERS_TABLE = "latest_counters"
DAILY_VIEWS_TABLE = "daily_views"
COUNTED_READINGS_TABLE = "counted_readings"
INGEST_HEALTH_TABLE = "ingest_health"

HEALTH_WINDOW_DURATION = "10 minutes"

_VIDEO_DAY_KEY = ["snapshot_date", "video_id"]
_DAY_VIDEO_LAYOUT = {"partition_by": ["snapshot_date"], "sort_by": ["video_id"]}


def start_latest_counters(
    items: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each video's most recently fetched counters. State holds one reading per video."""
    readings = filter_with_video_id(items).select(
        F.col("id").alias("video_id"), *ITEM_ORDER, *counter_columns()
    )
    latest_df = last_per_key(readings, ["video_id"], ITEM_ORDER)
    return _start_aggregate_upsert(
        latest_df, LATEST_COUNTERS_TABLE, ["video_id"], root, every
    )


def read_latest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Read the counters from each video's most recently fetched item."""
    return get_latest_version(spark, root).read(LATEST_COUNTERS_TABLE).drop("item_id")


def start_ingest_health(
    items: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ingest_health``: item and error counts per run kind and ten-minute window.

    State holds the item ids seen so far and one row of counts per window and run kind.
    """
    error_conditions = {
        "id_missing": ~is_filled(F.col("id")),
        "views_missing": F.col("view_count").isNull(),
        "negatives": F.least(*COUNTERS) < 0,
    }
    counts_df = (
        items.select("*", *counter_columns())
        .select(
            *ITEM_ORDER,
            "run_kind",
            *[condition.alias(name) for name, condition in error_conditions.items()],
        )
        .dropDuplicates(["item_id"])
        .groupBy(
            F.window("fetched_at", HEALTH_WINDOW_DURATION)["start"].alias(
                "window_start"
            ),
            "run_kind",
        )
        .agg(
            F.count("*").alias("n"),
            *[F.count_if(name).alias(name) for name in error_conditions],
        )
    )
    return _start_aggregate_upsert(
        counts_df, INGEST_HEALTH_TABLE, ["window_start", "run_kind"], root, every
    )


def start_daily_views(
    items: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_views``: video count and total views per snapshot date.

    Each video is counted once per day, using the valid reading with the lowest ``item_id``. State
    holds that reading, and each micro-batch applies a delta to the totals. Item ids follow arrival
    order, so a counted reading is replaced only when files arrive out of order. Only then are the
    views to retract looked up, in that day's partition of ``counted_readings``.
    """
    # current_timestamp() is constant within a micro-batch and unchanged when the batch is replayed.
    batch_timestamp = F.current_timestamp()
    first_reading = F.min(F.struct("item_id", "arrived", "view_count")).alias("first")
    counted_df = (
        filter_valid_view_readings(items, "snapshot_date")
        .withColumn("arrived", batch_timestamp)
        .groupBy(*_VIDEO_DAY_KEY)
        .agg(first_reading, (F.min("arrived") != F.max("arrived")).alias("displaces"))
        .where(F.col("first.arrived") == batch_timestamp)
        .select(*_VIDEO_DAY_KEY, "first.item_id", "first.view_count", "displaces")
    )

    def to_deltas(readings: DataFrame, sign: int) -> DataFrame:
        views_delta = (sign * F.col("view_count")).alias("total_views")
        return readings.select(
            "snapshot_date", F.lit(sign).cast("long").alias("videos"), views_delta
        )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing_df = draft.read(COUNTED_READINGS_TABLE)
        appended_df = draft.append(
            COUNTED_READINGS_TABLE, batch_df, **_DAY_VIDEO_LAYOUT
        )
        deltas = [to_deltas(appended_df, 1)]
        replacements_df = appended_df.where("displaces")
        if affected_dates := [
            row[0]
            for row in replacements_df.select("snapshot_date").distinct().collect()
        ]:
            candidates_df = existing_df.where(
                F.col("snapshot_date").isin(affected_dates)
            )
            replaced_df = candidates_df.join(
                replacements_df, _VIDEO_DAY_KEY, "left_semi"
            )
            deltas.append(
                to_deltas(first_per_key(replaced_df, _VIDEO_DAY_KEY, ["item_id"]), -1)
            )
        daily_delta_df = work_table(_sum_by_day(deltas))
        previous_totals_df = draft.read(DAILY_VIEWS_TABLE).join(
            daily_delta_df, "snapshot_date", "left_semi"
        )
        draft.patch(
            DAILY_VIEWS_TABLE,
            _sum_by_day([previous_totals_df, daily_delta_df]),
            ["snapshot_date"],
        )
        draft.merge_small_folders(COUNTED_READINGS_TABLE, **_DAY_VIDEO_LAYOUT)

    handler = make_batch_handler(
        root,
        write_batch,
        {
            DAILY_VIEWS_TABLE: to_deltas(counted_df, 1),
            COUNTED_READINGS_TABLE: counted_df,
        },
    )
    return start(
        counted_df, DAILY_VIEWS_TABLE, root, handler, every, output_mode="update"
    )


def _sum_by_day(dfs: Sequence[DataFrame]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("videos", "total_views")]
    return union_by_name(dfs).groupBy("snapshot_date").agg(*sums)


def _start_aggregate_upsert(
    aggregate_df: DataFrame,
    table: str,
    key: Sequence[str],
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Publish a streaming aggregate by upserting the groups that each micro-batch updates."""
    handler = make_batch_handler(
        root,
        lambda draft, batch_df: draft.patch(table, batch_df, key),
        {table: aggregate_df},
    )
    return start(aggregate_df, table, root, handler, every, output_mode="update")
