"""Corpus-wide counts of keys that are too numerous for one row each, such as word n-grams.

The corpus is hash-partitioned once, by text, into *blocks* of a few megabytes. Each block
pre-aggregates its keys and sends one message to each *shard* of the key space, with the keys packed
into a binary column. Shards respond in the same format, and the responses are cogrouped with the
blocks. Every pass within a query reuses the same shuffle of the texts.

The block and shard counts scale with the corpus, so memory per task is bounded. A key that occurs
everywhere costs one entry per block. The computation depends only on the texts, so a retried task
produces the same messages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.frames import (
    Columns,
    arrow_schema,
    to_arrow_table,
    join_on_text_key,
    release_memory,
    settle,
    text_key,
)
from viewtide.llm.ragged import run_offsets
from viewtide.llm.texts import to_binary_array
from viewtide.session import get_shuffle_partitions

# A task needs about 25 times its block size in memory. More blocks mean fewer keys per message, so
# the default block size scales with the square root of the corpus size, between these bounds.
BLOCK_BYTES = 6 << 20
MAX_BLOCK_BYTES = 64 << 20

_TEXT_BYTES_PER_MESSAGE = 500
_MIN_BLOCK_BYTES = 256 << 10
_BYTES_PER_ROW = 64
# If duplicates of one text exceed this fraction of a block, only one copy is assigned to a block.
_HOT_KEY_FRACTION = 1 / 16


@dataclass(frozen=True)
class Block:
    """The input of one task: distinct texts, their row counts and any shard responses."""

    number: int
    texts: pa.Array
    copies: np.ndarray
    answers: pa.Table | None


class BlockedCorpus:
    """A corpus hash-partitioned into ``count`` blocks. Duplicates of a text always share a block.

    A text with enough duplicates to skew its block is a *hot key*. Only one representative row is
    assigned to a block, and its results are joined back to the original rows.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        self._names = docs.columns
        self._text_at = [name.lower() for name in self._names].index("text")
        self._slots = [f"_{i}" for i in range(len(self._names))]
        self._slots[self._text_at] = "text"
        rows = docs.toDF(*self._slots).withColumn("_hash", F.xxhash64(_text_or_empty()))

        size_col = F.sum(F.octet_length(_text_or_empty()) + _BYTES_PER_ROW).alias(
            "bytes"
        )
        key_stats = settle(
            rows.groupBy("_hash").agg(F.count("*").alias("copies"), size_col)
        )
        hot_key_threshold = (block_bytes or BLOCK_BYTES) * _HOT_KEY_FRACTION
        is_hot_key = (F.col("copies") > 1) & (F.col("bytes") > hot_key_threshold)
        effective_bytes = F.col("bytes") / F.when(
            is_hot_key, F.col("copies")
        ).otherwise(1)
        total_bytes, n_hot_keys = key_stats.agg(
            F.sum(effective_bytes), F.count_if(is_hot_key)
        ).first()
        self.count = compute_block_count(docs, total_bytes or 0, block_bytes)

        block_id = F.pmod("_hash", F.lit(self.count)).cast("int").alias("block")
        self._crowds = self._stand_ins = None
        if n_hot_keys:
            hot_keys = settle(key_stats.where(is_hot_key).select("_hash"))
            self._crowds = rows.join(hot_keys, "_hash", "left_semi")
            self._stand_ins = self._crowds.groupBy(
                (block_id + self.count).alias("block"), _text_or_empty().alias("text")
            ).agg(F.count("*").alias("_copies"))
            rows = rows.join(hot_keys, "_hash", "left_anti")
        self._rows = rows.select(
            block_id, F.lit(1).cast("long").alias("_copies"), *self._slots
        )

    def map(
        self,
        compute: Callable[[Block], Columns],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``compute`` to each block and its ``responses``, and return the resulting rows."""
        result_schema = arrow_schema(schema)

        def process_block(rows: pa.Table, block_responses: pa.Table | None) -> pa.Table:
            if not rows.num_rows:
                return result_schema.empty_table()
            return to_arrow_table(
                compute(_build_block(rows, block_responses)[0]), result_schema
            )

        result = _apply_per_block(self._rows, responses, process_block, schema)
        if self._stand_ins is None:
            return result
        return result.union(
            _apply_per_block(self._stand_ins, responses, process_block, schema)
        )

    def annotate(
        self, compute: Callable[[Block], Columns], schema: str, responses: DataFrame
    ) -> DataFrame:
        """Add to the corpus the columns that ``compute`` returns for each block's distinct texts."""
        result_schema = arrow_schema(schema)
        result_columns = [f"_result_{name}" for name in result_schema.names]

        def add_result_columns(df: DataFrame) -> DataFrame:
            output_schema = StructType(list(df.schema.toNullable()))
            for name, field in zip(result_columns, StructType.fromDDL(schema)):
                output_schema.add(name, field.dataType)
            output_arrow_schema = to_arrow_schema(output_schema)

            def process_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
                if not rows.num_rows:
                    return output_arrow_schema.empty_table()
                block, text_indices = _build_block(rows, block_responses)
                row_results = to_arrow_table(compute(block), result_schema).take(
                    text_indices
                )
                return pa.table(
                    [*rows.columns, *row_results.columns], schema=output_arrow_schema
                )

            return _apply_per_block(df, responses, process_block, output_schema)

        rows = add_result_columns(self._rows).select(*self._slots, *result_columns)
        if self._crowds is not None:
            hot_key_results = add_result_columns(self._stand_ins).select(
                text_key().alias("text_key"), *result_columns
            )
            rows = rows.union(
                join_on_text_key(self._crowds, hot_key_results).select(rows.columns)
            )
        return (
            rows.toDF(*self._names, *result_columns)
            .withColumns(dict(zip(result_schema.names, map(F.col, result_columns))))
            .drop(*result_columns)
        )


def compute_block_count(
    docs: DataFrame, total_bytes: float, block_bytes: int | None
) -> int:
    """Return a block count that keeps blocks within ``block_bytes`` and uses all partitions."""
    if block_bytes is None:
        target_bytes = math.sqrt(_TEXT_BYTES_PER_MESSAGE * total_bytes)
        block_bytes = min(max(target_bytes, BLOCK_BYTES), MAX_BLOCK_BYTES)
    parallelism = min(
        get_shuffle_partitions(docs.sparkSession), total_bytes / _MIN_BLOCK_BYTES
    )
    return max(1, math.ceil(total_bytes / block_bytes), math.ceil(parallelism))


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _apply_per_block(
    rows: DataFrame,
    responses: DataFrame | None,
    process_block: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def run(block: pa.Table, block_responses: pa.Table | None) -> pa.Table:
        result = process_block(block, block_responses)
        release_memory()
        return result

    blocks = rows.groupBy("block")
    if responses is None:
        return blocks.applyInArrow(lambda block: run(block, None), schema)
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(run, schema)


def _build_block(
    rows: pa.Table, responses: pa.Table | None
) -> tuple[Block, np.ndarray]:
    """Build a block from the rows and return it with each row's index into its distinct texts."""
    encoded = rows["text"].combine_chunks().fill_null("").dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    row_counts = np.bincount(text_indices, rows["_copies"].to_numpy()).astype(np.int64)
    return (
        Block(rows["block"][0].as_py(), encoded.dictionary, row_counts, responses),
        text_indices,
    )


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition 64-bit hashes into equal ranges, so that sorted hashes are also sorted by shard."""
    return ((hashes >> 32) * np.uint64(n_shards)) >> 32


def build_shard_messages(
    block_id: int, shard_ids: np.ndarray, **payload: np.ndarray
) -> Columns:
    """Build one (block, shard, payload...) row per shard. Entries must be sorted by shard."""
    offsets = run_offsets(shard_ids)
    packed = {name: pack(values, offsets) for name, values in payload.items()}
    return {
        "block": np.full(len(offsets) - 1, block_id),
        "shard": shard_ids[offsets[:-1]],
        **packed,
    }


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of a ragged array as one binary value."""
    return to_binary_array(values.tobytes(), offsets * values.itemsize)


def unpack(
    column: pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into the values and offsets that were passed to :func:`pack`."""
    packed = column.cast(pa.large_binary()).combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = packed.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
