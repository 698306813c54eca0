"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A single fixed-size sketch would saturate and report every hash as repeated. Instead, the top bits
of a hash select a shard, and each shard is an independent sketch held by one task. Every block
builds a sparse partial sketch of (address, count) pairs, where an address maps to one counter in
each sketch row. The shards merge these partial sketches and return to each block those of its
addresses with an estimated count of at least two. Estimates are never below the true count.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.blocks import (
    Block,
    BlockedCorpus,
    build_shard_messages,
    pack,
    hash_to_shard,
    unpack,
)
from viewtide.llm.frames import Columns, arrow_schema, to_arrow_table
from viewtide.llm.texts import mix64

# With these settings, about 1% of the hashes that occur once are falsely reported as repeated.
ROWS = 3
COUNTERS_PER_ENTRY = 4

_MOST = np.iinfo(np.uint32).max
_PARTIAL = "block int, shard int, addresses binary, counts binary"


def build_count_min_sketch(
    blocks: BlockedCorpus, hash_fn: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Count hashes across all blocks and return the responses read by :func:`make_count_estimator`."""
    num_shards = blocks.count
    partial_schema = arrow_schema(_PARTIAL)

    def build_partial_sketch(block: Block) -> Columns:
        addresses, counts = np.unique(
            _sketch_addresses(hash_fn(block), num_shards), return_counts=True
        )
        return build_shard_messages(
            block.number,
            addresses >> 32,
            addresses=addresses.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )

    partials = blocks.map(build_partial_sketch, _PARTIAL).groupBy("shard")
    return partials.applyInArrow(
        lambda shard: to_arrow_table(_merge_sketches(shard), partial_schema), _PARTIAL
    )


def make_count_estimator(
    block: Block, num_shards: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps this block's hashes to their estimated corpus-wide counts."""
    addresses, offsets = unpack(block.answers["addresses"], np.uint32)
    shard_ids = np.repeat(
        block.answers["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    repeated = pd.Index(shard_ids << 32 | addresses)
    counts_with_default = np.append(
        unpack(block.answers["counts"], np.uint32)[0], np.uint32(1)
    )
    return lambda hashes: counts_with_default[
        repeated.get_indexer(_sketch_addresses(hashes, num_shards))
    ]


def _sketch_addresses(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return hash_to_shard(hashes, num_shards) << 32 | hashes & np.uint64(_MOST)


def _merge_sketches(partials: pa.Table) -> Columns:
    addresses, offsets = unpack(partials["addresses"], np.uint32)
    counts = unpack(partials["counts"], np.uint32)[0].astype(np.float64)
    width = COUNTERS_PER_ENTRY * len(addresses)
    min_counts = np.full(len(addresses), float(_MOST))
    for row in range(ROWS):
        counter_idx = hash_to_shard(
            mix64(addresses | np.uint64(row + 1 << 32)), width
        ).view(np.int64)
        np.minimum(
            min_counts, np.bincount(counter_idx, counts)[counter_idx], out=min_counts
        )
    repeated = np.flatnonzero(min_counts > 1)
    repeated_offsets = np.searchsorted(repeated, offsets)
    return {
        "block": partials["block"],
        "shard": partials["shard"],
        "addresses": pack(addresses[repeated], repeated_offsets),
        "counts": pack(min_counts[repeated].astype(np.uint32), repeated_offsets),
    }
