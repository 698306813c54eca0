"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/write=<id>``. Readers do not list these
folders. They load the latest *version*, a small numbered metadata file in ``<root>/_editions``
that lists each table's folders. A job that stops before publishing a version has no visible
effect, and a reader sees a consistent snapshot for as long as it holds a version.

Upserts and deletes on a keyed table are written as *patches*, which are merged on read. Write
cost is therefore proportional to the change, and the whole table is rewritten only once its
patches have grown large.

Nothing is overwritten or deleted. :meth:`Version.unused_folders` lists the folders that a
retention policy may remove.
"""

import uuid
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.operators.merge import last_per_key, union_by_name
from viewtide.session import create_small_df
from viewtide.sources.files import Folder

EDITIONS = "_editions"
REMOVED = "_removed"

# Above this folder count, a table's patches or its smaller data folders are compacted into one.
MAX_FOLDERS = 8
# Patches are compacted into the base table once they exceed half its size by this many bytes.
SMALL_PATCH_BYTES = 64 << 10


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published first. No writes are visible, so it is safe to retry."""


@dataclass
class TableFiles:
    """A table's schema and data locations: folders under the root and external paths read in place."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Version:
    """A snapshot of the tables under a root, as of one published version."""

    def __init__(self, root: Folder, number: int, tables: dict[str, TableFiles]):
        self.spark = root.spark
        self.root = root
        self.number = number
        self.tables = tables

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its patches applied, by default using the schema it was created with."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table {name} is published under {self.root.path}"
            )
        files = self.tables[name]
        schema = schema or StructType.fromJson(files.schema)
        dfs = [self.spark.read.schema(schema).parquet(path) for path in files.adopted]
        if files.folders:
            dfs.append(self._read_folders(name, files.folders, schema))
        if not dfs:
            dfs.append(create_small_df(self.spark, [], schema))
        base_df = union_by_name(df.select(*schema.names) for df in dfs)
        if not files.patches:
            return base_df
        patched_keys_df = self._read_folders(name, files.patches, schema).select(
            *files.key
        )
        upserts_df = self._read_patches(name, schema).where(~F.col(REMOVED))
        return union_by_name(
            [base_df.join(patched_keys_df, files.key, "left_anti"), upserts_df]
        ).select(*schema.names)

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self.root, self.number + 1, deepcopy(self.tables))

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference: replaced data and unpublished writes."""
        return [
            self.root.child(f"{name}/{folder}")
            for name, files in self.tables.items()
            for folder in self.root.names(name)
            if f"{name}/{folder}" not in files.folders + files.patches
        ]

    def _read_folders(
        self, name: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", self.root.child(name)
        )
        return reader.parquet(*map(self.root.child, folders)).select(*schema.names)

    def _read_patches(self, name: str, schema: StructType) -> DataFrame:
        """Return the latest patch record for each key, including tombstones."""
        files = self.tables[name]
        patch_schema = StructType(list(schema)).add(REMOVED, "boolean")
        patch_dfs = [
            self._read_folders(name, [folder], patch_schema) for folder in files.patches
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        sequenced_df = union_by_name(
            df.withColumn("_turn", F.lit(i)) for i, df in enumerate(patch_dfs)
        )
        return last_per_key(sequenced_df, files.key, ["_turn"]).select(
            *patch_schema.names
        )


class Draft(Version):
    """An uncommitted version. Its writes are visible only through this draft until it is published."""

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, TableFiles(schema.jsonValue()))

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet files with a table, without copying or modifying them."""
        self.tables[name].adopted.append(Folder(self.spark, path).absolute())

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        folder = self._write(name, df, partition_by, sort_by)
        self.declare(name, df.schema)
        self.tables[name].folders.append(folder)
        return self.spark.read.schema(df.schema).parquet(self.root.child(folder))

    def merge_small_folders(self, name: str, **layout: Sequence[str]) -> None:
        """Compact a table's smaller folders into one once it has more than ``MAX_FOLDERS``."""
        files = self.tables[name]
        if len(files.folders) > MAX_FOLDERS:
            by_size = sorted(files.folders, key=self.root.size, reverse=True)
            large_folders = by_size[: MAX_FOLDERS // 2]
            small_folders = by_size[MAX_FOLDERS // 2 :]
            df = self._read_folders(
                name, small_folders, StructType.fromJson(files.schema)
            )
            files.folders = [*large_folders, self._write(name, df, **layout)]

    def patch(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: Column | bool = False,
        **layout: Sequence[str],
    ) -> DataFrame:
        """Upsert ``df``, which must be unique on ``key``; rows where ``removed`` is true are deletes.

        Returns only the patch rows, read back from storage. They may have extra columns, which
        the table ignores.
        """
        files = self.tables[name]
        schema = StructType.fromJson(files.schema)
        folder = self._write(name, df.withColumn(REMOVED, F.lit(removed)))
        files.key, files.patches = list(key), [*files.patches, folder]

        external_bytes = sum(Folder(self.spark, path).size() for path in files.adopted)
        table_bytes = external_bytes + sum(map(self.root.size, files.folders))
        if (
            sum(map(self.root.size, files.patches))
            > table_bytes / 2 + SMALL_PATCH_BYTES
        ):
            self.rewrite(name, self.read(name), schema, **layout)
        elif len(files.patches) > MAX_FOLDERS:
            files.patches = [self._write(name, self._read_patches(name, schema))]
        return self._read_folders(name, [folder], df.schema)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        **layout: Sequence[str],
    ) -> DataFrame:
        """Replace a table's contents with ``df``, which may be derived from the table itself.

        Readers see the columns in ``schema``, which defaults to the schema of ``df``.
        """
        self.tables[name] = TableFiles((schema or df.schema).jsonValue())
        return self.append(name, df, **layout)

    def publish(self) -> Version:
        """Atomically commit all writes, making them visible to readers."""
        metadata = {name: asdict(files) for name, files in self.tables.items()}
        try:
            self.root.create_json(f"{EDITIONS}/{self.number:010d}.json", metadata)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.path} changed during this job"
            ) from error
        return Version(self.root, self.number, deepcopy(self.tables))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> str:
        folder = f"{name}/write={uuid.uuid4()}"
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        sorted_df = (
            rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
            if sort_by
            else rebalanced_df
        )
        sorted_df.write.partitionBy(*partition_by).parquet(self.root.child(folder))
        return folder


def get_latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest version under ``path``, or an empty version 0 if none is published."""
    root = Folder(spark, path)
    version_files = root.names(EDITIONS)
    if not version_files:
        return Version(root, 0, {})
    metadata = root.read_json(f"{EDITIONS}/{version_files[-1]}")
    tables = {name: TableFiles(**files) for name, files in metadata.items()}
    return Version(root, int(version_files[-1].removesuffix(".json")), tables)
