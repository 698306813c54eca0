"""Batches of records to be loaded into the warehouse.

A batch, such as one run or one set of staged files, is loaded or rejected as a whole. Multiple
batches share the same three DataFrames, so processing a backlog takes the same number of Spark
jobs as loading a single batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.operators.discovery import with_topics
from viewtide.operators.merge import union_by_name
from viewtide.operators.normalize import (
    catalog_fields,
    counter_columns,
    deduplicate_items,
    filter_with_video_id,
)

CATALOG_RECORDS = "staged_dim"
FACT_RECORDS = "staged_facts"
LINK_RECORDS = "staged_topics"
RECORD_TABLES = (CATALOG_RECORDS, FACT_RECORDS, LINK_RECORDS)

# Records are applied in ascending order of ``batch``, then ``row_id``.
POSITION_COLUMNS = ("batch", "row_id")


@dataclass(frozen=True)
class Batches:
    """Catalog, fact and link records, each with its ``batch`` and ``row_id``.

    Batches built from metric readings contain only facts, with dates already cast to a date type.
    """

    catalog: DataFrame | None
    facts: DataFrame
    links: DataFrame | None

    @classmethod
    def of_readings(cls, readings_df: DataFrame) -> Self:
        return cls(None, _select_fact_records(readings_df), None)

    @classmethod
    def of_discoveries(cls, discovered_df: DataFrame) -> Self:
        """Split the output of :func:`flatten_discovered_items` into catalog, fact and link records."""
        return cls(
            discovered_df.select(*POSITION_COLUMNS, *schemas.CATALOG_RECORD.names),
            _select_fact_records(
                discovered_df.withColumn(
                    "snapshot_date", F.col("snapshot_date").cast("string")
                )
            ),
            discovered_df.select(
                *POSITION_COLUMNS, "video_id", F.explode("topics").alias("topic")
            ),
        )

    @classmethod
    def by_stamp(
        cls, catalog_df: DataFrame, facts_df: DataFrame, links_df: DataFrame
    ) -> Self:
        """Build one batch per ``file_stamp`` from staged records."""
        staged = cls(catalog_df, facts_df, links_df)
        return staged.map(lambda df: df.withColumnRenamed("file_stamp", "batch"))

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames that are present, keyed by the table name used in violations."""
        named_dfs = zip(RECORD_TABLES, (self.catalog, self.facts, self.links))
        return {name: df for name, df in named_dfs if df is not None}

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Batches":
        transformed = {name: transform(df) for name, df in self.tables().items()}
        return Batches(*map(transformed.get, RECORD_TABLES))

    def union(self, other: "Batches") -> "Batches":
        left, right = self.tables(), other.tables()
        unioned = {
            name: union_by_name([left[name], right[name]])
            for name in left.keys() & right.keys()
        }
        return Batches(*map((left | right | unioned).get, RECORD_TABLES))


def _select_fact_records(df: DataFrame) -> DataFrame:
    return df.select(*POSITION_COLUMNS, *schemas.FACT_RECORD.names)


def flatten_discovered_items(
    items_df: DataFrame,
    requested_df: DataFrame,
    batch: Column,
    region: str | None = None,
) -> DataFrame:
    """Flatten and deduplicate the items requested by their own run, and add their ``topics``."""
    fields = [
        "run_id",
        "snapshot_date",
        *catalog_fields(region).values(),
        *counter_columns(),
    ]
    responses_df = deduplicate_items(
        filter_with_video_id(items_df), batch.alias("batch"), *fields
    )
    return with_topics(responses_df, requested_df).withColumnRenamed(
        "item_id", "row_id"
    )


def extract_item_readings(items_df: DataFrame, batch: Column) -> DataFrame:
    """Extract the snapshot date and counters of each deduplicated item."""
    readings_df = deduplicate_items(
        items_df, batch.alias("batch"), "snapshot_date", *counter_columns()
    )
    return readings_df.withColumnRenamed("item_id", "row_id")
