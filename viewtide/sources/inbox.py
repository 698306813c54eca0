"""Read and write the inbox, where a collector saves each raw details response as a plain file:

    <inbox>/run_id=<number>/snapshot_date=<YYYY-MM-DD>/<any name>

Names that start with ``_`` or ``.`` are ignored, so a file can be staged under one and renamed.
"""

import re
import uuid
from collections.abc import Collection, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewtide.functions.parsing import parse_date
from viewtide.operators.responses import parse_pages
from viewtide.schemas import STRING, record
from viewtide.session import (
    default_settings,
    list_input_files,
    create_small_df,
    work_table,
)
from viewtide.sources.files import Folder

_RUN_FOLDER_PATTERN = re.compile(r"run_id=(0|-?[1-9]\d{0,18})")
_PARTITION_COLUMNS = ("run_id", "snapshot_date")
# The default open cost of 4 MB per file limits each task to at most 32 files.
_SMALL_FILES_CONFIG = {"spark.sql.files.openCostInBytes": "16k"}


def write_pages(pages_df: DataFrame, path: str) -> None:
    """Write the ``body`` of each page to a separate file, in parallel across all cores.

    On a mounted disk, tasks write the files directly, since Hadoop's writer may spawn two
    processes per file. Other file systems use Spark's writer, which appends a newline to each body.
    """
    spark = pages_df.sparkSession
    root = Folder(spark, path).absolute()
    body = F.coalesce("body", F.lit(""))
    pages_df = pages_df.repartition(spark.sparkContext.defaultParallelism)
    if not root.startswith("file:"):
        writer = pages_df.select(*_PARTITION_COLUMNS, body).write.option(
            "maxRecordsPerFile", 1
        )
        writer.partitionBy(*_PARTITION_COLUMNS).mode("append").text(root)
        return

    def write_partition(rows: Iterable[Row]) -> None:
        for folder, name, content in rows:
            temp_path = Path(root.removeprefix("file:"), folder, f"_{uuid.uuid4().hex}")
            if not temp_path.parent.exists():
                temp_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path.write_bytes(content)
            temp_path.replace(temp_path.with_name(name))

    # File names are derived from the page, so task retries do not create duplicate files.
    pages_df.select(
        F.format_string(
            "run_id=%s/snapshot_date=%s",
            *(F.col(c).cast(STRING) for c in _PARTITION_COLUMNS),
        ),
        F.format_string("page-%s-%x.json", "page_id", F.xxhash64("*")),
        body.cast("binary"),
    ).foreachPartition(write_partition)


def list_run_folders(inbox: Folder) -> dict[int, str]:
    """Map each run ID to its folder name, sorted by run ID."""
    matches = filter(None, map(_RUN_FOLDER_PATTERN.fullmatch, inbox.names()))
    return dict(sorted((int(match[1]), match[0]) for match in matches))


def read_pages(inbox: Folder, run_folders: Collection[str]) -> DataFrame:
    """Read one row per file, with ``page_id`` (its relative path), ``run_id`` and ``snapshot_date``.

    Each file is read once and materialized with the columns added by :func:`parse_pages`. A file
    that is not directly inside a date partition has a null ``snapshot_date``.
    """
    spark = inbox.spark
    paths = [inbox.child(name) for name in run_folders]
    raw_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    root_depth = len(re.split("/+", inbox.absolute()))

    def extract_page_id(path: Column) -> Column:
        segments = F.split(
            F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "/+"
        )
        return F.array_join(
            F.slice(segments, root_depth + 1, F.size(segments)), "/"
        ).alias("page_id")

    def parse_files(files_df: DataFrame) -> DataFrame:
        run_id = F.regexp_extract("page_id", _RUN_FOLDER_PATTERN.pattern, 1).cast(
            "long"
        )
        date_str = F.regexp_extract(
            "page_id", r"\A[^/]+/snapshot_date=([^/]+)/[^/]+\z", 1
        )
        pages_df = files_df.withColumns(
            {"run_id": run_id, "snapshot_date": parse_date(date_str)}
        )
        return work_table(parse_pages(pages_df))

    with default_settings(spark, _SMALL_FILES_CONFIG):
        page_id = extract_page_id(F.col("_metadata.file_path"))
        parsed_df = parse_files(raw_df.select(page_id, F.col("value").alias("body")))
    # Spark lists empty files but returns no rows for them. Add them back so they are reported too.
    paths_df = create_small_df(
        spark, zip(list_input_files(raw_df)), record(path=STRING)
    )
    empty_files_df = paths_df.select(extract_page_id(F.col("path"))).join(
        parsed_df, "page_id", "left_anti"
    )
    return parsed_df.unionByName(
        parse_files(empty_files_df.withColumn("body", F.lit("")))
    )
