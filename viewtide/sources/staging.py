"""Staging area for ``dim_video``, ``fact_stats`` and ``video_topic`` files (``<kind>_<stamp>.json``).

This library writes JSON Lines directories whose records include ``row_id`` and ``file_stamp``.
External tools may write any format supported by :mod:`viewtide.sources.json_files`.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.operators.batches import Batches
from viewtide.operators.merge import union_by_name
from viewtide.sources import delivery
from viewtide.sources.files import Folder
from viewtide.sources.json_files import read_records


class FileKind(NamedTuple):
    name: str
    record: StructType

    @property
    def schema(self) -> StructType:
        return schemas.concat_schemas(schemas.STAGED_POSITION, self.record)


FILE_KINDS = (
    FileKind("dim_video", schemas.CATALOG_RECORD),
    FileKind("fact_stats", schemas.FACT_RECORD),
    FileKind("video_topic", schemas.LINK_RECORD),
)

# Unique key within a batch. Includes topic because links extracted from one item share its row id.
RECORD_KEY = ("file_kind", "row_id", "topic")


class StagingArea:
    """Reads and writes the files in a staging directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(self, batches: Batches, whole_stamp: str | None = None) -> None:
        """Stage records without validation, one file per kind and ``batch`` (used as the stamp).

        All three files are written for ``whole_stamp``, even if empty, so that an older file is
        not mistaken for the latest of its kind.
        """
        tables = batches.tables().values()
        batch_counts = (
            union_by_name(records.select("batch") for records in tables)
            .groupBy("batch")
            .count()
        )
        required_stamps = [] if whole_stamp is None else [whole_stamp]
        delivery.write_batches(
            self.folder,
            [
                records.select(
                    delivery.file_name(kind.name, F.col("batch")),
                    "row_id",
                    F.col("batch").alias("file_stamp"),
                    *kind.record.names,
                )
                for kind, records in zip(FILE_KINDS, tables, strict=True)
            ],
            dict.fromkeys(required_stamps, 0) | dict(sorted(batch_counts.collect())),
            even_if_empty=[kind.name for kind in FILE_KINDS if required_stamps],
        )

    def files(self, kind: FileKind) -> dict[str, str]:
        """Return one kind's file names by stamp, oldest first. Modification times are ignored."""
        return delivery.list_batch_files(self.folder, kind.name)

    def files_by_stamp(self) -> dict[str, list[str]]:
        """Return the file names grouped by stamp, oldest first."""
        files_by_kind = [self.files(kind) for kind in FILE_KINDS]
        stamps = sorted(set().union(*files_by_kind))
        return {
            stamp: [files[stamp] for files in files_by_kind if stamp in files]
            for stamp in stamps
        }

    def stamps(self) -> list[str]:
        """Return the stamps that have at least one file, oldest first."""
        return list(self.files_by_stamp())

    def newest_stamps(self) -> list[str]:
        """Return the latest stamp of each kind. They may differ, but must exist and be complete."""
        stamps_by_kind = [list(self.files(kind)) for kind in FILE_KINDS]
        for kind, stamps in zip(FILE_KINDS, stamps_by_kind):
            if not stamps:
                raise FileNotFoundError(f"No {kind.name}_*.json in {self.folder.path}")
        self.require_finished([stamps[-1] for stamps in stamps_by_kind])
        return [stamps[-1] for stamps in stamps_by_kind]

    def unfinished_stamps(self) -> list[str]:
        """Return the stamps whose write is in progress or was interrupted."""
        return delivery.find_incomplete_batches(self.folder, self.files_by_stamp())

    def require_finished(self, stamps: Collection[str]) -> None:
        if incomplete := sorted(set(stamps) & set(self.unfinished_stamps())):
            raise delivery.IncompleteBatchError(
                f"The batch {incomplete[0]} in {self.folder.path} is unfinished: it has a folder"
                f" with neither a packing list nor {delivery.SUCCESS_MARKER}"
            )

    def read(self, stamps: Collection[str]) -> Batches:
        """Read the files with the given stamps, one batch per stamp."""
        self.require_finished(stamps)
        return Batches.by_stamp(*(self._read_kind(kind, stamps) for kind in FILE_KINDS))

    def read_one_of_each(self, stamps: list[str]) -> Batches:
        """Read one file per kind, in ``FILE_KINDS`` order, with each file's stamp as ``batch``."""
        kind_stamp_pairs = zip(FILE_KINDS, stamps, strict=True)
        return Batches.by_stamp(
            *(self._read_kind(kind, [stamp]) for kind, stamp in kind_stamp_pairs)
        )

    def _read_kind(self, kind: FileKind, stamps: Collection[str]) -> DataFrame:
        files = {
            stamp: name for stamp, name in self.files(kind).items() if stamp in stamps
        }
        native_files, external_files = delivery.split_files_by_writer(
            self.folder, files
        )
        columns = kind.schema.names
        dfs = [delivery.read(self.folder, native_files, kind.schema)]
        if external_files:
            records = read_records(self.folder, external_files, kind.schema, "row_id")
            dfs.append(
                records.select("position", "batch", *kind.record.names).toDF(*columns)
            )
        return union_by_name(dfs)


def union_staged_records(batches: Batches) -> DataFrame:
    """Union all staged records, tagged with ``file_kind``. Columns a kind lacks are null."""
    return union_by_name(
        records.select(F.lit(kind.name).alias("file_kind"), "*")
        for kind, records in zip(FILE_KINDS, batches.tables().values(), strict=True)
    )
