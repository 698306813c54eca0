"""Deduplicate and parse raw JSON details responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.parsing import END_SENTINEL_KEY, END_SENTINEL_JSON, STRICT_JSON
from viewtide.operators.merge import union_by_name
from viewtide.schemas import RESOURCE
from viewtide.session import work_table

# A body is parsed as the first element of an array and is complete only if the sentinel is second.
ENVELOPE_START = '{"pages":['
ENVELOPE_END = f",{END_SENTINEL_JSON}]}}"
ENVELOPE_SCHEMA = f"pages ARRAY<STRUCT<items: ARRAY<STRING>, {END_SENTINEL_KEY}: BOOLEAN>>, _broken STRING"


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Remove duplicate pages, shuffling only the bodies of pages with a duplicate id."""
    duplicate_ids_df = work_table(
        pages_df.groupBy("page_id").count().where(F.col("count") > 1)
    )
    unique_df, duplicates_df = (
        pages_df.join(duplicate_ids_df, "page_id", how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name([unique_df, duplicates_df.distinct()])


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's ``body``, adding a ``readable`` flag and ``resources`` as JSON strings.

    A body is readable if it is exactly one JSON object whose ``items``, if present, is an array.
    Only unreadable pages keep their ``body``.
    """
    envelope_json = F.concat(F.lit(ENVELOPE_START), F.col("body"), F.lit(ENVELOPE_END))
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_broken"}
    page, sentinel = (F.get("_envelope.pages", index) for index in (0, 1))
    is_complete = (
        F.col("_envelope._broken").isNull()
        & page.isNotNull()
        & sentinel[END_SENTINEL_KEY]
    )
    return (
        # Wrapping from_json in a generator parses the body once, however many filters reference it.
        pages_df.withColumn(
            "_envelope",
            F.explode(F.array(F.from_json(envelope_json, ENVELOPE_SCHEMA, options))),
        )
        .withColumn("readable", is_complete.eqNullSafe(True))
        .withColumn("resources", F.when(F.col("readable"), page["items"]))
        .withColumn("body", F.when(~F.col("readable"), F.col("body")))
        .drop("_envelope")
    )


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable pages to quarantine, in their original landed form."""
    return parsed_df.where(~F.col("readable")).drop("readable", "resources")


def explode_page_items(parsed_df: DataFrame) -> DataFrame:
    """Return one row per resource in the landed item schema, with ``page_id`` and ``item_no``.

    Resources are parsed individually, so a type mismatch in one does not affect the others.
    """
    page_cols = parsed_df.drop("body", "readable", "resources").columns
    return (
        parsed_df.select(
            *page_cols, F.posexplode("resources").alias("position", "text")
        )
        .withColumn("resource", F.from_json("text", RESOURCE, STRICT_JSON))
        .select(
            *page_cols,
            (F.col("position") + 1).alias("item_no"),
            "resource.id",
            "resource.snippet",
            F.col("resource.contentDetails").alias("content_details"),
            "resource.statistics",
        )
    )
