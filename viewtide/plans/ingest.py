"""Queries that read and flatten raw collector data and search the catalog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.text import coalesce_to_empty_array
from viewtide.jobs.responses import read_responses
from viewtide.operators import discovery, normalize, responses, search
from viewtide.reports import catalog
from viewtide.reports.inventory import with_flat_tags, with_flat_topics
from viewtide.session import new_work_dir
from viewtide.settings import HITS_PER_SEARCH, SEARCH_TERMS, STUDY_START
from viewtide.sources.editions import get_latest_version
from viewtide.sources.tables import read_catalog, read_table, read_tables


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_items")


def _read_discovery_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_items(spark, data_dir).where(F.col("run_kind") == schemas.DISCOVERY)


def _read_requested_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.aggregate_requested_videos(
        *read_tables(spark, data_dir, "search_pages", "search_terms")
    )


def scan_detail_pages(
    spark: SparkSession, data_dir: str, aside_dir: str | None = None
) -> DataFrame:
    """Extract the main text fields of every resource in the raw responses.

    Malformed pages are quarantined in the ``unreadable_pages`` table under ``aside_dir``.
    """
    quarantine_draft = get_latest_version(
        spark, aside_dir or new_work_dir(spark, "set-aside")
    ).draft()
    items = read_responses(
        read_table(spark, data_dir, "detail_pages"), quarantine_draft
    )
    quarantine_draft.publish()
    return items.select(
        "page_id",
        "item_no",
        "run_id",
        F.col("id").alias("video_id"),
        "snippet.title",
        F.col("snippet.channelTitle").alias("channel_title"),
        F.col("snippet.publishedAt").alias("published_at"),
        "content_details.duration",
        F.col("statistics.viewCount").alias("view_text"),
        F.col("statistics.likeCount").alias("like_text"),
        F.size(coalesce_to_empty_array(F.col("snippet.tags"))).alias("tag_count"),
    )


def scan_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each resource in the raw responses into one row of catalog fields and counters."""
    pages = responses.deduplicate_pages(read_table(spark, data_dir, "detail_pages"))
    items = responses.explode_page_items(responses.parse_pages(pages))
    return items.select(
        "page_id",
        "item_no",
        "snapshot_date",
        F.col("id").alias("video_id"),
        *normalize.catalog_fields().values(),
        *normalize.counter_columns(),
    ).transform(with_flat_tags)


def scan_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search hit with its rank across all pages of that search."""
    return discovery.rank_hits(read_table(spark, data_dir, "search_pages"))


def discover_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos found by each discovery run, with their topics."""
    return with_flat_topics(_read_requested_videos(spark, data_dir))


def lookup_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the requested videos with the responses received in each discovery run."""
    return discovery.reconcile_responses(
        _read_requested_videos(spark, data_dir), _read_discovery_items(spark, data_dir)
    )


def known_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the videos that the daily snapshot must cover."""
    return read_catalog(spark, data_dir).select("video_id")


def known_video_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the known video IDs into as few detail requests as possible."""
    return discovery.build_detail_requests(known_video_ids(spark, data_dir))


def filter_publication_window(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the catalog videos that fall within each publication window."""
    return catalog.videos_in_windows(
        read_catalog(spark, warehouse_dir or data_dir), data_dir
    )


def search_catalog(
    spark: SparkSession,
    data_dir: str,
    query: str = SEARCH_TERMS[0][0],
    limit: int = HITS_PER_SEARCH,
    language: str | None = "fr",
    region: str | None = None,
    published_after: datetime | None = STUDY_START,
    published_before: datetime | None = None,
) -> DataFrame:
    """Return the top keyword matches; defaults to the first standard search term, in French."""
    videos = read_catalog(spark, data_dir)
    return search.search(
        videos, query, limit, language, region, published_after, published_before
    )


def discover_topics_from_catalog(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[tuple[str, str]] = SEARCH_TERMS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Assign topics by running the search terms against the catalog in each publication window."""
    return catalog.topics_by_search(
        read_catalog(spark, warehouse_dir or data_dir), data_dir, terms
    )


def build_dim_rows(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Build one catalog dimension row per item."""
    fields = normalize.catalog_fields(region).values()
    return with_flat_tags(
        normalize.deduplicate_items(_read_items(spark, data_dir), *fields)
    )


def build_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per item, with its snapshot date and view, like and comment counts."""
    return normalize.deduplicate_items(
        _read_items(spark, data_dir), "snapshot_date", *normalize.counter_columns()
    )


def build_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per discovery item and topic under which its run found the video."""
    items = normalize.deduplicate_items(
        _read_discovery_items(spark, data_dir), "run_id"
    )
    return discovery.with_topics(items, _read_requested_videos(spark, data_dir)).select(
        "item_id", F.explode("topics").alias("topic"), "run_id", "video_id"
    )


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw ISO 8601 duration and its parsed value in seconds."""
    seconds = normalize.catalog_fields()["duration_sec"]
    return normalize.deduplicate_items(
        _read_items(spark, data_dir), "content_details.duration", seconds
    )


def normalize_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw counter strings and their parsed numeric values."""
    raw_counters = [
        F.col("statistics")[field].alias(name.replace("_count", "_text"))
        for name, field in normalize.COUNTER_FIELDS.items()
    ]
    return normalize.deduplicate_items(
        _read_items(spark, data_dir), *raw_counters, *normalize.counter_columns()
    )


def resolve_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's audio language, falling back to its metadata language."""
    language = normalize.catalog_fields()["default_language"]
    return normalize.deduplicate_items(_read_items(spark, data_dir), language)


def extract_nested_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which nested structs each item has, and count its tags (zero if missing)."""
    parts = ("snippet", "content_details", "statistics")
    presence_flags = [F.col(part).isNotNull().alias(f"has_{part}") for part in parts]
    tag_count = F.size(normalize.catalog_fields()["tags"]).alias("tag_count")
    return normalize.deduplicate_items(
        _read_items(spark, data_dir), *presence_flags, tag_count
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and malformed durations and counters in each run."""
    return normalize.profile_numeric_fields(_read_items(spark, data_dir))
