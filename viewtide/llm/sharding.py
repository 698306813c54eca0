"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a ring of 64-bit hashes. Rows are processed in ring order, and
each is assigned to the first virtual node clockwise from its key hash whose shard has capacity.

The algorithm is sequential, but all rows on the arc between two virtual nodes probe the same nodes.
So Spark sorts the rows by ring position and counts them per arc, the driver allocates slots per
arc, and each row looks up its assignment by binary search. Rows are processed only by built-in
Spark functions.
"""

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.frames import settle, temp_column_name

VIRTUAL_NODES = 256


class _SlotRange(NamedTuple):
    """A range of consecutive row serial numbers mapped to consecutive slots of one shard."""

    first_serial: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: Column | str,
    num_shards: int,
    ties: Sequence[Column | str] = (),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and ``home_shard`` columns.

    ``home_shard`` is the shard the row would get without capacity limits. With a ``slack`` of 0,
    shard row counts differ by at most one. Otherwise each shard holds up to ``1 + slack`` times the
    mean, and fewer rows are reassigned when rows or shards are added.

    Rows with equal keys, including null, are ordered by ``ties`` and share a shard until it reaches
    capacity, so any amount of key skew is supported. Rows that are also equal on ``ties`` get
    distinct slots in an unspecified order.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    node_positions, node_shards = zip(
        *build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    )
    position_col, partition_col, serial_col, arc_col, range_col = (
        temp_column_name() for _ in range(5)
    )

    # Including the source partition ID lets identical rows be split across range partitions.
    sort_cols = [position_col, *ties, partition_col]
    sorted_df = settle(
        df.withColumns(
            {position_col: F.xxhash64(key), partition_col: F.spark_partition_id()}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                serial_col: F.monotonically_increasing_id(),
                partition_col: F.spark_partition_id(),
            }
        )
        .withColumn(arc_col, _bisect_right(node_positions, F.col(position_col)))
        .drop(position_col)
    )
    # Serial numbers are consecutive within a partition. Partitions and arcs are both in ring order,
    # so the number of segments collected is at most partitions plus virtual nodes.
    segments = sorted_df.groupBy(partition_col, arc_col).agg(
        F.min(serial_col).alias("first"), F.count("*")
    )
    segments = sorted(
        segments.drop(partition_col).collect(), key=lambda segment: segment["first"]
    )
    slot_ranges = list(
        _allocate_slot_ranges(
            segments,
            node_shards,
            compute_shard_capacities(sum(s[-1] for s in segments), num_shards, slack),
        )
    )

    first_serials = [r.first_serial for r in slot_ranges]
    indexed_df = sorted_df.withColumn(
        range_col, _bisect_right(first_serials, F.col(serial_col)) - 1
    )
    slot_offsets = [r.first_slot - r.first_serial for r in slot_ranges]
    return indexed_df.withColumns(
        {
            "shard": F.get(
                _long_array_literal([r.shard for r in slot_ranges]), F.col(range_col)
            ).cast("int"),
            "slot": F.col(serial_col)
            + F.get(_long_array_literal(slot_offsets), F.col(range_col)),
            "home_shard": F.get(
                _long_array_literal(node_shards), F.col(arc_col) % len(node_shards)
            ).cast("int"),
        }
    ).drop(partition_col, serial_col, arc_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard.

    No additional shuffle is needed: each file holds part of one shard, sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return sorted (position, shard) pairs of all virtual nodes. Adding shards moves no nodes."""
    shard = F.expr(f"id div {virtual_nodes}")
    replica = F.col("id") % virtual_nodes
    nodes_df = spark.range(num_shards * virtual_nodes).select(
        F.xxhash64(shard, replica), shard
    )
    return sorted(map(tuple, nodes_df.collect()))


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slot_ranges(
    segments: list[Row], node_shards: Sequence[int], capacities: list[int]
) -> Iterator[_SlotRange]:
    loads = [0] * len(capacities)
    for node, serial, remaining in segments:
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield _SlotRange(serial, shard, loads[shard])
                loads[shard] += allocated
                serial += allocated
                remaining -= allocated
            node += 1


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` from a single literal; one per element would slow query planning."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = _long_array_literal(sorted_values)
    strides = F.lit(
        [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
