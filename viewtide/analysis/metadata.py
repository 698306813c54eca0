"""Title and channel history, catalog drift and channel grouping, derived from raw video items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.text import is_filled
from viewtide.operators.components import with_connected_components
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.merge import last_per_key, union_by_name
from viewtide.operators.normalize import (
    ITEM_ORDER,
    catalog_fields,
    filter_with_video_id,
)
from viewtide.operators.ordering import (
    apply_ordered_by_key,
    with_previous,
    with_running_total,
)
from viewtide.session import checkpoint
from viewtide.sources.warehouse import UPSERT_COLUMNS

COMPARED_FIELDS = ("title", "channel_id", "channel_title", "category_id", "definition")


def versions(items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each video's title and channel title.

    A version is a run of consecutive observations with the same two values, so reverting to an
    earlier title starts a new version. ``valid_to`` is null for the current version.
    """
    fields = catalog_fields()
    tracked_fields = F.struct(fields["title"], fields["channel_title"]).alias("label")
    with_snippet = filter_with_video_id(items).where(F.col("snippet").isNotNull())
    observations = with_snippet.select(
        F.col("id").alias("video_id"), *ITEM_ORDER, tracked_fields
    )
    return apply_ordered_by_key(observations, "video_id", ITEM_ORDER, _build_versions)


def _build_versions(sightings: DataFrame) -> DataFrame:
    lagged = with_previous(sightings, ["video_id"], ITEM_ORDER, "label", "previous")
    changed = ~F.col("label").eqNullSafe(F.col("previous"))
    numbered = with_running_total(
        lagged, ["video_id"], ITEM_ORDER, changed.cast("int"), "number"
    )

    # Duplicate each row that starts a new version so it also closes the previous version.
    is_end = F.col("ends")
    end_flags = F.when(changed & (F.col("number") > 1), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        numbered.withColumn("ends", F.explode(end_flags))
        .groupBy(
            "video_id",
            (F.col("number") - is_end.cast("int")).cast("int").alias("version_no"),
            F.when(is_end, F.col("previous")).otherwise(F.col("label")).alias("label"),
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(is_end, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(~is_end).alias("sightings"),
        )
        .select(
            "video_id", "version_no", "label.*", "valid_from", "valid_to", "sightings"
        )
    )


def detect_metadata_drift(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Return catalog values that differ from the video's latest complete item.

    ``merge_repairs`` indicates whether upserting that item would fix the value.
    """
    fields = catalog_fields()
    complete_items = items.dropna(subset=["id", "snippet", "content_details"]).select(
        F.col("id").alias("video_id"),
        *ITEM_ORDER,
        F.struct(*[fields[name] for name in COMPARED_FIELDS]).alias("seen"),
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("stored_value"),
            F.col("seen")[name].alias("seen_value"),
        )
        for name in COMPARED_FIELDS
    ]
    return (
        catalog.join(last_per_key(complete_items, ["video_id"], ITEM_ORDER), "video_id")
        .select(
            "video_id",
            F.inline(F.array(*comparisons)),
            F.col("fetched_at").alias("seen_at"),
        )
        .where(~F.col("stored_value").eqNullSafe(F.col("seen_value")))
        .withColumn("merge_repairs", F.col("field").isin(*UPSERT_COLUMNS))
    )


def channel_groups(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Group channel ids into connected components by shared current or past titles.

    Each id is linked only to the lowest id with the same title. This yields the same components as
    linking all pairs, with one edge per id and title no matter how common the title is.
    """
    fields = catalog_fields()
    columns = ["channel_id", "channel_title"]
    channel_titles = checkpoint(
        union_by_name(
            [
                catalog.select(*columns),
                items.select(*[fields[name] for name in columns]),
            ]
        )
        .where(is_filled(F.col("channel_id")) & is_filled(F.col("channel_title")))
        .distinct()
    )
    shared_titles = (
        channel_titles.groupBy("channel_title")
        .agg(F.min("channel_id").alias("lowest_id"), F.count("*").alias("ids"))
        .where(F.col("ids") > 1)
    )
    edges = skew_aware_join(channel_titles, shared_titles, ["channel_title"]).select(
        "channel_id", "lowest_id"
    )
    channels = channel_titles.groupBy("channel_id").agg(F.count("*").alias("titles"))
    grouped = with_connected_components(
        channels, "channel_id", edges, "group_id", "group_size"
    )
    return grouped.select("channel_id", "group_id", "group_size", "titles")
