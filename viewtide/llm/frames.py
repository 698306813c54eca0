"""DataFrame helpers for adding result columns to a corpus and limiting disk usage in long jobs."""

import contextvars
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.texts import SLICE_BYTES, slice_texts
from viewtide.operators.joins import skew_aware_join
from viewtide.session import discarding_work_tables, work_table

# Result columns by name: numpy arrays, Arrow arrays or lists of equal length.
Columns = Mapping[str, Any]

TEXT_KEY_BYTES = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` returns for each slice of texts, one row per text.

    Only the text column is sent to Python, with invalid UTF-8 replaced by U+FFFD. Does not shuffle.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_texts(batch, slice_bytes):
                yield to_arrow_table(
                    func(texts), output_schema
                ).to_struct_array().combine_chunks()
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its output.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = temp_column_name()
    return _flatten_struct(
        docs.withColumn(struct_col, udf(F.make_valid_utf8("text"))), struct_col
    )


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of the corpus. It may return any number of rows per slice."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in slice_texts(batch["text"], slice_bytes):
                yield from to_arrow_table(
                    func(batch.slice(offset, len(texts))), output_schema
                ).to_batches()
                offset += len(texts)
        release_memory()

    return docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def text_key() -> Column:
    """Return the join key for a text: a prefix of its SHA-256 digest. Null is treated as empty."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return F.substring(digest, 1, TEXT_KEY_BYTES)


def join_on_text_key(docs: DataFrame, per_text_df: DataFrame) -> DataFrame:
    """Left join ``per_text_df``, which must have at most one row per ``text_key``, onto ``docs``.

    Adaptive query execution splits the skewed partitions caused by heavily duplicated texts.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    fields = F.struct(*per_text_df.drop("text_key").columns)
    results = per_text_df.select(
        F.col("text_key").alias(key_col), fields.alias(struct_col)
    )
    return _flatten_struct(
        skew_aware_join(
            docs.withColumn(key_col, text_key()), results, [key_col], "left"
        ),
        struct_col,
    ).drop(key_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    names = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a work table and let Spark delete the upstream shuffle files immediately.

    Otherwise they would remain until the next garbage collection and accumulate across steps.
    """
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return work_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate work tables it wrote."""
    outer_context = contextvars.copy_context()
    with discarding_work_tables():
        return outer_context.run(settle, build())
