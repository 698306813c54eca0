"""Read and write the landing folder, where each snapshot run arrives as ``run_<run_id>.json``.

Records follow ``schemas.VIDEO_ITEMS``. A collector that writes the file directly only needs to
provide ``id``, ``snapshot_date`` and ``statistics``; the run ID is derived from the file name.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.merge import union_by_name
from viewtide.schemas import SNAPSHOT, VIDEO_ITEMS
from viewtide.sources import delivery
from viewtide.sources.files import Folder
from viewtide.sources.json_files import read_records

RUN_FILE_KIND = "run"
# Writes of up to this many items stay uncompressed for easy inspection. Larger ones are compressed.
MAX_UNCOMPRESSED_ITEMS = 50_000


def write_runs(items_df: DataFrame, path: str) -> None:
    """Write items as one batch per run. Duplicates are written but counted once in the manifest."""
    run_counts = items_df.groupBy("run_id").agg(F.count_distinct("item_id")).collect()
    record_counts = {str(run_id): count for run_id, count in sorted(run_counts)}
    output_df = items_df.select("*", delivery.file_name(RUN_FILE_KIND, F.col("run_id")))
    is_large = sum(record_counts.values()) > MAX_UNCOMPRESSED_ITEMS
    delivery.write_batches(
        Folder(items_df.sparkSession, path),
        [output_df],
        record_counts,
        compress=is_large,
    )


def list_run_files(landing: Folder) -> dict[str, str]:
    """Map each run ID to its file name, sorted numerically by run ID."""
    files = delivery.list_batch_files(landing, RUN_FILE_KIND)
    run_ids = (
        run_id
        for run_id in files
        if run_id.removeprefix("-").isdecimal() and run_id == str(int(run_id))
    )
    return {run_id: files[run_id] for run_id in sorted(run_ids, key=int)}


def read_runs(landing: Folder, run_ids: Collection[str]) -> DataFrame:
    """Read the items from the files of the given runs."""
    files = {
        run_id: name
        for run_id, name in list_run_files(landing).items()
        if run_id in run_ids
    }
    internal_files, external_files = delivery.split_files_by_writer(landing, files)
    dfs = [delivery.read(landing, internal_files, VIDEO_ITEMS)]
    if external_files:
        defaults = {
            "item_id": F.coalesce("item_id", "position"),
            "run_id": F.col("batch").cast("long"),
            "run_kind": F.coalesce("run_kind", F.lit(SNAPSHOT)),
        }
        dfs.append(
            read_records(landing, external_files, VIDEO_ITEMS, "item_id").withColumns(
                defaults
            )
        )
    return union_by_name(dfs).select(*VIDEO_ITEMS.names)
