"""Spark session helpers and the shared directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.sources.files import ScratchFolder

# Use RocksDB because streaming state outgrows the heap, and checkpoint only each micro-batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = STATE_STORE_CONFIG | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("work_tables")


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("viewtide").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, without overriding keys that are already set.

    The changes are visible to jobs in other threads, so use this only for task-sizing settings.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_isolated_session(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` to an isolated session with ``settings``. Existing config takes precedence."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from plan statistics, without reading any data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the same paths as ``rows.inputFiles()``, without one JVM round trip per path."""
    string_utils = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined_paths = string_utils.join("\r\n", rows._jdf.inputFiles())
    return joined_paths.splitlines()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="viewtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_get_work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_work_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/viewtide"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def work_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that joins are planned with accurate size statistics.

    Also useful for data that is read repeatedly and benefits from column pruning. In loops, use
    this instead of :func:`checkpoint`: a checkpoint inherits the size estimate of its plan, and
    estimates multiply with every join.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, _get_work_root(spark))
    _scratch_folders.get([]).append(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def discarding_work_tables() -> Iterator[None]:
    """On exit, delete only the work tables created in this block or decorated function.

    Intended for jobs that write their results. A returned DataFrame may still depend on them.
    """
    created_folders: list[ScratchFolder] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few Python rows, such as settings or log lines."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run ``job`` on each input in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
