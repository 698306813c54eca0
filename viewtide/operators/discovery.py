"""Derive the videos a discovery run requests, and their topics, from raw search result pages.

A search is identified by ``(run_id, term_id, window_id)``. Its hits are the video ids on its pages,
ordered by page number, arrival order and position. Pages delivered more than once are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.text import filter_non_empty
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.normalize import deduplicate_items, filter_with_video_id
from viewtide.operators.ordering import SLICE, top_n_per_group, with_running_total
from viewtide.settings import HITS_PER_SEARCH, IDS_PER_REQUEST

SEARCH_KEYS = ("run_id", "term_id", "window_id")
PAGE_ORDER = ("page_no", "page_id")
PAGE_ID_BITS_PER_SLICE = 16
REQUEST_SLICES = 2**14


def _extract_page_hits(pages_df: DataFrame) -> DataFrame:
    hits = filter_non_empty(F.col("items.id.videoId")).alias("hits")
    return pages_df.select(*SEARCH_KEYS, *PAGE_ORDER, hits).distinct()


def rank_hits(pages_df: DataFrame) -> DataFrame:
    """Return each hit with its ``hit_rank`` within its search. Pages are ranked before exploding."""
    arrival_bucket = F.shiftright("page_id", PAGE_ID_BITS_PER_SLICE).alias("arrival")
    sliced_df = _extract_page_hits(pages_df).withColumn(
        SLICE, F.struct("page_no", arrival_bucket)
    )
    ranked_pages_df = with_running_total(
        sliced_df, SEARCH_KEYS, PAGE_ORDER, F.size("hits"), "last_rank"
    )
    return ranked_pages_df.select(
        *SEARCH_KEYS,
        "page_no",
        (F.col("last_rank") - F.size("hits") + 1).alias("first_rank"),
        F.posexplode("hits").alias("position", "video_id"),
    ).select(
        *SEARCH_KEYS,
        (F.col("first_rank") + F.col("position")).cast("int").alias("hit_rank"),
        "page_no",
        "video_id",
    )


def aggregate_search_results(
    pages_df: DataFrame, limit: int = HITS_PER_SEARCH
) -> DataFrame:
    """Return one row per search with an array of its first ``limit`` ``hits``, including duplicates.

    These are always within the first ``limit`` non-empty pages, which bounds the collected list.
    """
    non_empty_first = [F.size("hits") == 0, *PAGE_ORDER]
    ordered_hits = F.sort_array(F.collect_list(F.struct("place", "hits")))["hits"]
    return (
        top_n_per_group(
            _extract_page_hits(pages_df), SEARCH_KEYS, non_empty_first, limit
        )
        .groupBy(*SEARCH_KEYS)
        .agg(F.slice(F.flatten(ordered_hits), 1, limit).alias("hits"))
    )


def deduplicate_hits(results_df: DataFrame) -> DataFrame:
    """Return one row per search and distinct video, with the ``hit_rank`` of its first occurrence."""
    return (
        results_df.withColumn("video_id", F.explode(F.array_distinct("hits")))
        .withColumn("hit_rank", F.array_position("hits", F.col("video_id")).cast("int"))
        .drop("hits")
    )


def aggregate_requested_videos(
    pages_df: DataFrame, terms_df: DataFrame, limit: int = HITS_PER_SEARCH
) -> DataFrame:
    """Aggregate hits per run and video into sorted ``topics``, search count and best rank."""
    results_df = aggregate_search_results(pages_df, limit).join(
        terms_df.select("term_id", "topic"), "term_id"
    )
    return (
        deduplicate_hits(results_df)
        .groupBy("run_id", "video_id")
        .agg(
            F.sort_array(F.collect_set("topic")).alias("topics"),
            F.count("*").alias("searches"),
            F.min("hit_rank").alias("best_rank"),
        )
    )


def with_topics(responses_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Keep the responses requested by their own run and add the ``topics`` they were found under."""
    topics_df = requested_df.select("run_id", "video_id", "topics")
    return skew_aware_join(responses_df, topics_df, ["run_id", "video_id"])


def reconcile_responses(requested_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Reconcile requested videos with API responses, returning an ``outcome`` per run and video.

    The outcome is ``found``, ``unanswered`` (requested only) or ``unasked`` (returned only).
    """
    responses_df = (
        deduplicate_items(filter_with_video_id(items_df), "run_id", "snippet.title")
        .groupBy("run_id", "video_id")
        .agg(F.count("*").alias("answers"), F.min_by("title", "item_id").alias("title"))
    )
    outcome = (
        F.when(F.col("answers").isNull(), "unanswered")
        .when(F.col("searches").isNull(), "unasked")
        .otherwise("found")
    )
    return requested_df.join(responses_df, ["run_id", "video_id"], "full").select(
        "run_id",
        "video_id",
        outcome.alias("outcome"),
        F.coalesce("answers", F.lit(0)).alias("answers"),
        "title",
    )


def build_detail_requests(
    videos_df: DataFrame, ids_per_request: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch distinct videos into requests of ``ids_per_request`` ids; only the last may be smaller.

    Order does not matter, so videos are numbered by hash bucket to avoid a global sort.
    """
    sliced_df = videos_df.select(
        "video_id", F.pmod(F.xxhash64("video_id"), REQUEST_SLICES).alias(SLICE)
    )
    row_index = F.col("place") - 1
    return with_running_total(sliced_df, [], ["video_id"], F.lit(1), "place").select(
        "video_id",
        (F.floor(row_index / ids_per_request) + 1).alias("request_no"),
        (row_index % ids_per_request + 1).cast("int").alias("slot"),
        videos_df.agg(F.ceil(F.count("*") / ids_per_request))
        .scalar()
        .alias("requests"),
    )
