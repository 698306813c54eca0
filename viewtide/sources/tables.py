"""Parquet readers for a directory with one ``<table>.parquet`` file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewtide import schemas
from viewtide.operators.batches import RECORD_TABLES, Batches
from viewtide.operators.merge import last_per_key
from viewtide.sources.editions import get_latest_version

# Limit the files per micro-batch so that progress is checkpointed while processing a backlog.
FILES_PER_TRIGGER = 5000


@dataclass(frozen=True)
class StarSchema:
    """Catalog (one row per video), facts (per video and day) and links (per video and topic).

    A warehouse also materializes ``newest_facts``, so reports need not scan the full history.
    """

    catalog: DataFrame
    facts: DataFrame
    links: DataFrame
    newest_facts: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables by name, in load order."""
        return dict(zip(schemas.STAR_SCHEMAS, (self.catalog, self.facts, self.links)))

    def latest(self) -> DataFrame:
        """Return the latest fact for each video."""
        return (
            get_latest_facts(self.facts)
            if self.newest_facts is None
            else self.newest_facts
        )


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact row for each video. Null counters are not filled from older rows."""
    return last_per_key(facts, ["video_id"], ["snapshot_date"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_staged_records(spark: SparkSession, data_dir: str) -> Batches:
    """Read the archived records of all staged files, one batch per ``file_stamp``."""
    return Batches.by_stamp(*read_tables(spark, data_dir, *RECORD_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.schema(schemas.TABLES[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read only the catalog, from the latest warehouse version or a plain Parquet table."""
    version = get_latest_version(spark, path)
    name = schemas.CATALOG_TABLE
    return version.read(name) if version.tables else read_table(spark, path, name)


def read_star_schema(spark: SparkSession, path: str) -> StarSchema:
    """Read the star schema from the latest warehouse version or from plain Parquet tables."""
    version = get_latest_version(spark, path)
    if not version.tables:
        return StarSchema(*read_tables(spark, path, *schemas.STAR_SCHEMAS))
    optional_tables = (
        [schemas.LATEST_FACT_TABLE]
        if schemas.LATEST_FACT_TABLE in version.tables
        else []
    )
    return StarSchema(*map(version.read, [*schemas.STAR_SCHEMAS, *optional_tables]))
