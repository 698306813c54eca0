"""Emit new topic links as soon as both a search hit and the matching video item have arrived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.text import filter_non_empty
from viewtide.operators.merge import union_by_name
from viewtide.operators.normalize import filter_with_video_id
from viewtide.schemas import DISCOVERY
from viewtide.settings import TOPICS
from viewtide.sources.editions import Draft, get_latest_version
from viewtide.streaming.runner import make_batch_handler, start

NEW_LINKS_TABLE = "new_links"
FIRST_RUNS_TABLE = "first_runs"
LINK_KEY = ["video_id", "topic"]


def start_new_links(
    pages: DataFrame,
    items: DataFrame,
    terms: DataFrame,
    stored_links: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match the ``pages`` and ``items`` streams within each run, regardless of arrival order.

    Each link missing from ``stored_links`` is appended once to ``new_links``. The ``first_runs``
    table records the run that produced it, and is updated if an earlier run arrives late.

    The state for each video holds its search hits and items, deduplicated by run and topic. A
    stream-stream join would keep every duplicate and emit every matching pair.
    """
    term_topics = terms.where(F.col("topic").isin(*TOPICS)).select("term_id", "topic")
    hit_video_id = F.explode(filter_non_empty(F.col("items.id.videoId"))).alias(
        "video_id"
    )
    search_hits = pages.join(term_topics, "term_id").select(
        "run_id", hit_video_id, "topic"
    )
    discovery_items = filter_with_video_id(items).where(F.col("run_kind") == DISCOVERY)

    # current_timestamp() is constant within a micro-batch and unchanged when the batch is replayed.
    batch_timestamp = F.current_timestamp()
    events = F.col("events")
    previous_events = F.filter(
        events, lambda event: event["arrived"] != batch_timestamp
    )
    changes = (
        union_by_name(
            [
                search_hits,
                discovery_items.select("run_id", F.col("id").alias("video_id")),
            ]
        )
        .dropDuplicates()
        .withColumn("arrived", batch_timestamp)
        .groupBy("video_id")
        .agg(F.collect_list(F.struct("run_id", "topic", "arrived")).alias("events"))
        .withColumn(
            "topic", F.explode(F.array_distinct(F.array_compact(events["topic"])))
        )
        .withColumns(
            {
                "first_run_id": _first_matched_run(events),
                "noted": _first_matched_run(previous_events),
            }
        )
        .where(~F.col("first_run_id").eqNullSafe(F.col("noted")))
        .drop("events")
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        upserted_df = draft.patch(
            FIRST_RUNS_TABLE,
            batch_df.join(stored_links, LINK_KEY, "left_anti"),
            LINK_KEY,
        )
        draft.append(
            NEW_LINKS_TABLE, upserted_df.where(F.isnull("noted")).select(*LINK_KEY)
        )
        draft.merge_small_folders(NEW_LINKS_TABLE)

    tables = {
        NEW_LINKS_TABLE: changes.select(*LINK_KEY),
        FIRST_RUNS_TABLE: changes.drop("noted"),
    }
    return start(
        changes,
        NEW_LINKS_TABLE,
        root,
        make_batch_handler(root, write_batch, tables),
        every,
        "update",
    )


def read_new_links(spark: SparkSession, root: str) -> DataFrame:
    """Read the emitted links, each with the lowest run id that produced it."""
    version = get_latest_version(spark, root)
    return version.read(NEW_LINKS_TABLE).join(version.read(FIRST_RUNS_TABLE), LINK_KEY)


def _first_matched_run(events: Column) -> Column:
    """Return the lowest run id with both a search hit for ``topic`` and an item (null topic)."""
    hit_events = F.filter(events, lambda event: event["topic"] == F.col("topic"))
    item_events = F.filter(events, lambda event: event["topic"].isNull())
    return F.array_min(F.array_intersect(hit_events["run_id"], item_events["run_id"]))
