"""Flatten nested video resources into catalog and fact records.

``items_df`` follows the ``schemas.VIDEO_ITEMS`` schema. A missing object yields null fields, and
invalid values never raise an error: validation is left to the quality rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.parsing import parse_counter, parse_duration
from viewtide.functions.text import is_filled, coalesce_to_empty_array
from viewtide.operators.repeats import split_duplicate_candidates

# Event-time order of items, which can differ from their arrival order.
ITEM_ORDER = ("fetched_at", "item_id")

COUNTER_FIELDS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
}


def deduplicate_items(items_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per item with ``item_id``, ``video_id`` and the given columns.

    Delivery is at-least-once and duplicates are identical. They are detected by id, so the given
    columns are shuffled only for potential duplicates.
    """
    unique_df, candidates_df = (
        df.select("item_id", F.col("id").alias("video_id"), *columns)
        for df in split_duplicate_candidates(items_df, "item_id")
    )
    return unique_df.union(candidates_df.distinct())


def filter_with_video_id(items_df: DataFrame) -> DataFrame:
    """Return the items that have a video id."""
    return items_df.where(is_filled(F.col("id")))


def catalog_fields(region: str | None = None) -> dict[str, Column]:
    """Return the column expressions for a catalog record, except its id. ``region`` is set per run."""
    audio_language = F.nullif(F.col("snippet.defaultAudioLanguage"), F.lit(""))
    fields = {
        "title": F.col("snippet.title"),
        "channel_id": F.col("snippet.channelId"),
        "channel_title": F.col("snippet.channelTitle"),
        "published_at": F.col("snippet.publishedAt"),
        "category_id": F.col("snippet.categoryId"),
        "duration_sec": parse_duration(F.col("content_details.duration")),
        "definition": F.col("content_details.definition"),
        "default_language": F.coalesce(
            audio_language, F.col("snippet.defaultLanguage")
        ),
        "region": F.lit(region).cast("string"),
        "tags": coalesce_to_empty_array(F.col("snippet.tags")),
    }
    return {name: value.alias(name) for name, value in fields.items()}


def counter(name: str) -> Column:
    """Parse the named counter as a number. Null means hidden or unparseable, never zero."""
    return parse_counter(F.col("statistics")[COUNTER_FIELDS[name]]).alias(name)


def counter_columns() -> list[Column]:
    return [counter(name) for name in COUNTER_FIELDS]


def filter_valid_view_readings(items_df: DataFrame, *columns: str) -> DataFrame:
    """Return the items with a video id and a non-negative view count, without deduplicating."""
    view_count = counter("view_count")
    readings_df = filter_with_video_id(items_df).select(
        "item_id", F.col("id").alias("video_id"), *columns, view_count
    )
    return readings_df.where(F.col("view_count") >= 0)


def profile_numeric_fields(items_df: DataFrame) -> DataFrame:
    """Return missing, malformed and parsed counts and the value range per run and numeric field."""

    def build_conversion(field: str, raw_value: Column, parser) -> Column:
        return F.struct(
            raw_value.isNull().alias("missing"), parser(raw_value).alias("value")
        ).alias(field)

    conversions = [
        build_conversion("duration", F.col("content_details.duration"), parse_duration)
    ] + [
        build_conversion(field, F.col("statistics")[field], parse_counter)
        for field in COUNTER_FIELDS.values()
    ]
    is_missing = F.col("conversion.missing")
    value = F.col("conversion.value")
    return (
        deduplicate_items(items_df, "run_id", *conversions)
        .unpivot(
            "run_id", ["duration", *COUNTER_FIELDS.values()], "field", "conversion"
        )
        .groupBy("run_id", "field")
        .agg(
            F.count_if(is_missing).alias("missing"),
            F.count_if(~is_missing & value.isNull()).alias("malformed"),
            F.count(value).alias("parsed"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
