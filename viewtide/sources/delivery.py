"""Write and read batches of JSON files staged for a downstream job or stream.

A large logical file is a folder of JSON Lines part files, so that it can be written and read in
parallel. It is written to a hidden staging path and then renamed into place. A *manifest* with
the batch's record count is written last and commits the batch. This lets a stream detect when it
has read every record, and ensures that a partial write is never committed.

External writers do not need a manifest. They write either a plain file or a folder finalized
with a ``_SUCCESS`` marker, preferably under a name that starts with ``_``, and then rename it.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.session import run_concurrently, with_isolated_session, create_small_df
from viewtide.sources.files import Folder
from viewtide.sources.tables import FILES_PER_TRIGGER

MANIFEST_KIND = "packing_list"
FILE_NAME_COLUMN = "file_name"
FILE_SUFFIX = ".json"
SUCCESS_MARKER = "_SUCCESS"
SINGLE_PART_FILE = "part-0.json"
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Gzip files are not splittable, so cap the number of records per part file.
COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "500000",
}
# Let each task keep this many output files open, so it does not have to sort its records first.
CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# By default Spark reads a type mismatch as null, which would be mistaken for a hidden counter.
READ_OPTIONS = {"mode": "FAILFAST"}


class IncompleteBatchError(FileNotFoundError):
    """Raised when a batch is still being written or its writer stopped before finishing."""


def file_name(kind: str, batch: Column) -> Column:
    """Build the ``FILE_NAME_COLUMN`` column: ``<kind>_<batch>.json``."""
    return F.concat(F.lit(f"{kind}_"), batch.cast("string"), F.lit(FILE_SUFFIX)).alias(
        FILE_NAME_COLUMN
    )


def write_batches(
    folder: Folder,
    dfs: Iterable[DataFrame],
    record_counts: Mapping[str, int],
    even_if_empty: Iterable[str] = (),
    compress: bool = False,
) -> None:
    """Write each row to the file named in its ``FILE_NAME_COLUMN``, then write the manifests.

    ``record_counts`` maps each batch to its record count, in the order the batches should load.
    The kinds in ``even_if_empty`` get a file in every batch, even if they have no rows.
    With ``compress``, part files are gzipped; :func:`read` handles them transparently.
    Existing batches are preserved, and reusing a batch name raises ``FileExistsError``.
    """
    if existing_batches := sorted(
        record_counts.keys() & set(list_manifest_batches(folder))
    ):
        raise FileExistsError(
            f"{folder.path} already holds the batch {existing_batches[0]}"
        )
    options = WRITE_OPTIONS | (COMPRESSION_OPTIONS if compress else {})

    def write_to_staging(df: DataFrame) -> dict[str, str]:
        staging_dir = f"_incoming/{uuid.uuid4().hex}"
        writer = with_isolated_session(df, CONCURRENT_WRITER_CONFIG).write.options(
            **options
        )
        writer.partitionBy(FILE_NAME_COLUMN).json(folder.child(staging_dir))
        return {
            name.partition("=")[2]: f"{staging_dir}/{name}"
            for name in folder.names(staging_dir)
        }

    for staged_files in run_concurrently(folder.spark, write_to_staging, dfs):
        for name, staged_path in staged_files.items():
            folder.rename(staged_path, name)
    for batch, record_count in record_counts.items():
        for kind in even_if_empty:
            if batch not in list_batch_files(folder, kind):
                folder.make_folder(_batch_file_name(kind, batch))
        staging_dir = f"_incoming/{uuid.uuid4().hex}"
        folder.create_json(
            f"{staging_dir}/{SINGLE_PART_FILE}", {"records": record_count}
        )
        folder.rename(staging_dir, _batch_file_name(MANIFEST_KIND, batch))


def list_batch_files(folder: Folder, kind: str) -> dict[str, str]:
    """Map each batch to the name of its file of the given kind, sorted by batch name."""
    prefix = f"{kind}_"
    names = (
        name
        for name in folder.names()
        if name.startswith(prefix) and name.endswith(FILE_SUFFIX)
    )
    return dict(
        sorted((unquote(name[len(prefix) : -len(FILE_SUFFIX)]), name) for name in names)
    )


def split_files_by_writer(
    folder: Folder, files: Mapping[str, str]
) -> tuple[list[str], dict[str, str]]:
    """Return the file names written by :func:`write_batches`, and the external ones keyed by batch."""
    committed = set(list_manifest_batches(folder))
    internal_files = [
        name
        for batch, name in files.items()
        if batch in committed and folder.is_folder(name)
    ]
    return internal_files, {
        batch: name for batch, name in files.items() if name not in internal_files
    }


def read(folder: Folder, names: Collection[str], schema: StructType) -> DataFrame:
    """Read the records from files written by :func:`write_batches`."""
    if not names:
        return create_small_df(folder.spark, [], schema)
    return folder.spark.read.options(**READ_OPTIONS).json(
        list(map(folder.child, names)), schema
    )


def stream_file_arrivals(
    folder: Folder, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the path of every existing and new file, recursively, without opening the files."""
    return (
        folder.spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length LONG, content BINARY")
        .option("maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER)
        # The default maxFileAge would skip files moved in with an old modification time.
        .options(recursiveFileLookup=True, maxFileAge="100000d")
        .load(folder.child("[^_.]*"))
        .select("path")
    )


def find_incomplete_batches(
    folder: Folder, files: Mapping[str, Collection[str]]
) -> list[str]:
    """Return the batches that have no manifest and include a folder with no ``_SUCCESS`` marker."""
    committed = set(list_manifest_batches(folder))

    def is_incomplete(name: str) -> bool:
        return folder.is_folder(name) and not folder.has(f"{name}/{SUCCESS_MARKER}")

    return [
        b
        for b, names in files.items()
        if b not in committed and any(map(is_incomplete, names))
    ]


def get_batch_sizes(
    folder: Folder, files: Mapping[str, Collection[str]]
) -> dict[str, int]:
    """Return each batch's manifest record count, falling back to its byte count plus file count."""
    committed = set(list_manifest_batches(folder))
    return {
        batch: (
            read_manifest_record_count(folder, batch)
            if batch in committed
            else sum(map(folder.extent, names))
        )
        for batch, names in files.items()
    }


def find_unexpected_entries(
    folder: Folder, files: Mapping[str, Collection[str]]
) -> list[str]:
    """Return the folder entries that are neither listed in ``files`` nor manifests."""
    expected_names = set(list_batch_files(folder, MANIFEST_KIND).values()).union(
        *files.values()
    )
    return [name for name in folder.names() if name not in expected_names]


def list_manifest_batches(folder: Folder) -> list[str]:
    return list(list_batch_files(folder, MANIFEST_KIND))


def read_manifest_record_count(folder: Folder, batch: str) -> int:
    return folder.read_json(
        f"{_batch_file_name(MANIFEST_KIND, batch)}/{SINGLE_PART_FILE}"
    )["records"]


def _batch_file_name(kind: str, batch: str) -> str:
    return f"{kind}_{quote(batch, safe='')}{FILE_SUFFIX}"
