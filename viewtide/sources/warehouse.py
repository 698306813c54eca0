"""Warehouse storage: the star schema and a load log, as Parquet tables published together.

Each load upserts its incoming videos into the catalog. Facts and links are append-only.
Facts are partitioned by day and sorted by video, so reading one day or video avoids a full
scan. Appended facts and links record their source batch in ``added_by``, a lineage column that
is hidden from regular reads.

Every load also maintains a table of the latest fact per video. Reports read that table, so their
cost scales with the number of videos rather than the length of the history.
"""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.parsing import overflows_int, parse_date, parse_instant
from viewtide.functions.text import is_filled
from viewtide.operators.merge import get_rows_to_insert, get_upserted_rows
from viewtide.schemas import CATALOG_TABLE, FACT_TABLE, LINK_TABLE, LATEST_FACT_TABLE
from viewtide.settings import TOPICS
from viewtide.sources.editions import Draft, Version, get_latest_version
from viewtide.sources.tables import StarSchema, get_latest_facts, table_path

# Columns overwritten by an upsert. All other catalog columns keep their first loaded value.
UPSERT_COLUMNS = (
    "title",
    "channel_title",
    "duration_sec",
    "definition",
    "default_language",
    "tags",
)
PRIMARY_KEYS = {
    CATALOG_TABLE: ("video_id",),
    FACT_TABLE: ("video_id", "snapshot_date"),
    LINK_TABLE: ("video_id", "topic"),
}
TABLE_LAYOUTS = {
    CATALOG_TABLE: {"sort_by": ["published_at"]},
    FACT_TABLE: {"partition_by": ["snapshot_date"], "sort_by": ["video_id"]},
    LINK_TABLE: {"sort_by": ["topic", "video_id"]},
}
LINEAGE_SCHEMA = schemas.record(added_by=schemas.STRING)


def create_warehouse(
    spark: SparkSession, path: str, history: StarSchema | None = None
) -> Version:
    """Create missing tables, seeded from ``history`` if given. Existing tables are unchanged."""
    version = get_latest_version(spark, path)
    draft = version.draft()
    for name, schema in schemas.STAR_SCHEMAS.items():
        if name not in version.tables:
            draft.declare(name, schema)
            if history is not None:
                draft.append(
                    name, history.tables()[name].to(schema), **TABLE_LAYOUTS[name]
                )
    if LATEST_FACT_TABLE not in version.tables:
        draft.append(LATEST_FACT_TABLE, get_latest_facts(draft.read(FACT_TABLE)))
    return version if draft.tables == version.tables else draft.publish()


def shallow_clone_warehouse(spark: SparkSession, data_dir: str, path: str) -> Version:
    """Create a warehouse that references the Parquet tables in ``data_dir`` without copying them.

    Source files are read in place and never modified. All later writes go under ``path``. The
    latest-facts table is not materialized until :func:`create_warehouse` is also run on the clone.
    """
    version = get_latest_version(spark, path)
    if version.tables:
        raise FileExistsError(f"{path} already holds a warehouse")
    draft = version.draft()
    for name, schema in schemas.STAR_SCHEMAS.items():
        draft.declare(name, schema)
        draft.adopt(name, table_path(data_dir, name))
    return draft.publish()


def open_warehouse(spark: SparkSession, path: str) -> Version:
    """Return the latest version of a warehouse, raising an error if it does not exist."""
    version = get_latest_version(spark, path)
    if not schemas.STAR_SCHEMAS.keys() <= version.tables.keys():
        raise FileNotFoundError(f"There is no warehouse at {path}. Create it first.")
    return version


def read_with_lineage(version: Version, name: str) -> DataFrame:
    """Read facts or links including ``added_by``, which is null for the initial history."""
    return version.read(
        name, schemas.concat_schemas(schemas.STAR_SCHEMAS[name], LINEAGE_SCHEMA)
    )


def compact_warehouse(spark: SparkSession, path: str) -> Version:
    """Compact each table that has patches or spans several directories into one directory."""
    version = open_warehouse(spark, path)
    draft = version.draft()
    for name, files in version.tables.items():
        if files.patches or len(files.folders + files.adopted) > 1:
            visible_df = version.read(name)
            full_df = (
                read_with_lineage(version, name)
                if name in (FACT_TABLE, LINK_TABLE)
                else visible_df
            )
            draft.rewrite(
                name, full_df, visible_df.schema, **TABLE_LAYOUTS.get(name, {})
            )
    return draft.publish()


def upsert_catalog(
    draft: Draft,
    records: DataFrame,
    order_by: Sequence[str],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert validated catalog records. New videos get ``loaded_at`` (or now) as ``first_seen_at``.

    Returns one row per incoming video, with ``was_stored`` (whether it already existed) and
    ``batches`` (its distinct values of the first ``order_by`` column).
    """
    source_df = records.withColumns(
        {
            "published_at": parse_instant(F.col("published_at")),
            "duration_sec": F.col("duration_sec").cast("int"),
            "first_seen_at": F.lit(loaded_at or datetime.now(UTC)),
        }
    )
    key = PRIMARY_KEYS[CATALOG_TABLE]
    batches_agg = F.collect_set(order_by[0]).alias("batches")
    merged_df = get_upserted_rows(
        draft.read(CATALOG_TABLE), source_df, key, order_by, UPSERT_COLUMNS, batches_agg
    )
    written_df = draft.patch(
        CATALOG_TABLE, merged_df, key, **TABLE_LAYOUTS[CATALOG_TABLE]
    )
    return written_df.select("was_stored", "batches")


def insert_new_facts(
    draft: Draft,
    records: DataFrame,
    order_by: Sequence[str],
    origin: Column,
    snapshot_dates: Collection[date] | None = None,
) -> DataFrame:
    """Insert validated facts, keeping the first per video and day, and return the inserted rows.

    Only the date partitions that occur in ``records`` are read from the fact table; pass
    ``snapshot_dates`` if they are already known. ``origin`` is the expression for ``added_by``.
    """
    source_df = records.withColumn(
        "snapshot_date", F.col("snapshot_date").try_cast("date")
    )
    if snapshot_dates is None:
        snapshot_dates = [
            row.snapshot_date
            for row in source_df.select("snapshot_date").distinct().collect()
        ]
    target_df = draft.read(FACT_TABLE).where(
        F.col("snapshot_date").isin(*snapshot_dates)
    )
    inserted_df = _insert_if_absent(
        draft, FACT_TABLE, target_df, source_df, order_by, origin
    )
    if LATEST_FACT_TABLE in draft.tables:
        previous_latest_df = draft.read(LATEST_FACT_TABLE).join(
            inserted_df, "video_id", "left_semi"
        )
        latest_df = get_latest_facts(
            previous_latest_df.unionByName(inserted_df.drop("added_by"))
        )
        draft.patch(LATEST_FACT_TABLE, latest_df, ["video_id"])
    return inserted_df


def insert_new_links(
    draft: Draft, records: DataFrame, order_by: Sequence[str], origin: Column
) -> DataFrame:
    """Insert validated link records that do not exist yet, and return the inserted rows."""
    return _insert_if_absent(
        draft, LINK_TABLE, draft.read(LINK_TABLE), records, order_by, origin
    )


def _insert_if_absent(
    draft: Draft,
    name: str,
    target_df: DataFrame,
    source_df: DataFrame,
    order_by: Sequence[str],
    origin: Column,
) -> DataFrame:
    new_df = get_rows_to_insert(target_df, source_df, PRIMARY_KEYS[name], order_by)
    insert_df = new_df.select(*target_df.columns, origin.alias("added_by"))
    return draft.append(name, insert_df, **TABLE_LAYOUTS[name])


def filter_valid_catalog_records(records: DataFrame) -> DataFrame:
    """Keep records that have an id and fit the column types, for upserts without a quality gate."""
    return records.where(
        is_filled(F.col("video_id"))
        & ~overflows_int(F.col("duration_sec"))
        & parse_instant(F.col("published_at")).isNotNull()
    )


def filter_valid_fact_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep records with a known video and a valid date, for inserts without a quality gate."""
    valid_date_df = records.where(parse_date(F.col("snapshot_date")).isNotNull())
    return valid_date_df.join(catalog, "video_id", "left_semi")


def filter_valid_link_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep records with a known video and an allowed topic, for inserts without a quality gate."""
    return records.where(F.col("topic").isin(*TOPICS)).join(
        catalog, "video_id", "left_semi"
    )
