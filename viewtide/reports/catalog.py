"""Searches and checks that compare a catalog with the collector's settings and landed input.

Each function takes a ``catalog``, usually from a warehouse, and the directory of the other tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.analysis import metadata, searches
from viewtide.operators import quality, search
from viewtide.operators.batches import Batches, extract_item_readings
from viewtide.reports.inventory import with_flat_topics
from viewtide.session import create_small_df, work_table
from viewtide.settings import SEARCH_TERMS
from viewtide.sources.tables import read_staged_records, read_table, read_tables


def videos_in_windows(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Join each video to the publication windows it falls within."""
    windows = read_table(catalog.sparkSession, input_dir, "publication_windows")
    return search.join_publication_windows(
        catalog.select("video_id", "published_at"), windows
    )


def topics_by_search(
    catalog: DataFrame, input_dir: str, terms: Sequence[tuple[str, str]] = SEARCH_TERMS
) -> DataFrame:
    """Run the (term, topic) searches against the catalog per window and return matched topics."""
    spark = catalog.sparkSession
    term_rows = [(term_id, *term) for term_id, term in enumerate(terms)]
    terms_df = create_small_df(spark, term_rows, schemas.TABLES["search_terms"])
    windows = read_table(spark, input_dir, "publication_windows")
    return with_flat_topics(search.search_all(catalog, terms_df, windows))


def unstorable_values(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Return staged values that violate the warehouse's type, length or key constraints."""
    staged = read_staged_records(catalog.sparkSession, input_dir)
    return quality.constraint_violations(staged, catalog).withColumnRenamed(
        "batch", "file_stamp"
    )


def snapshot_violations(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Return the data quality violations that block snapshot runs, for catalog videos only."""
    items = read_table(catalog.sparkSession, input_dir, "video_items")
    readings = extract_item_readings(
        items.where(F.col("run_kind") == schemas.SNAPSHOT), F.col("run_id")
    )
    batches = Batches.of_readings(readings.join(catalog, "video_id", "left_semi")).map(
        work_table
    )
    return (
        quality.quality_violations(batches)
        .withColumnsRenamed({"batch": "run_id", "row_id": "item_id"})
        .drop("table_name")
    )


def drift(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Return catalog values that differ from the latest API response."""
    return metadata.detect_metadata_drift(
        catalog, read_table(catalog.sparkSession, input_dir, "video_items")
    )


def channel_groups(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Group the channel IDs that title-based reports conflate due to shared titles and renames."""
    items = read_table(catalog.sparkSession, input_dir, "video_items")
    return metadata.channel_groups(catalog, items)


def term_yield(catalog: DataFrame, input_dir: str) -> DataFrame:
    """Compute each search term's cost and how many videos it finds that are new or unique to it."""
    terms, pages = read_tables(
        catalog.sparkSession, input_dir, "search_terms", "search_pages"
    )
    return searches.term_yield(terms, pages, catalog)
