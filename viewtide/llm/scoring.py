"""Text scoring with count-based models that are too large to broadcast.

A model converts a text into 64-bit keys, one per token or byte, and maps each key to a value. Its
tables grow with the corpus, so they stay distributed: each block of texts looks up the values of
its distinct keys in the shards, then aggregates them per text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    build_shard_messages,
    pack,
    hash_to_shard,
    unpack,
)
from viewtide.llm.frames import (
    Columns,
    arrow_schema,
    to_arrow_table,
    map_slices,
    settle,
)
from viewtide.llm.ragged import lengths_to_offsets, segment_sums
from viewtide.llm.texts import Texts, mix64, slice_texts

# Maps a batch of texts to a flat int64 array of keys and the per-text offsets into it.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_END_OF_TEXT = 0
_LOOKUP_REQUEST_SCHEMA = "block int, shard int, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "block int, shard int, values binary"


@dataclass(frozen=True)
class Scorer:
    """The model interface used by :func:`score`.

    ``with_values`` adds a double ``value`` column to a DataFrame of distinct (``shard``, ``key``) rows.
    ``summarise`` computes the columns of ``schema`` from a batch's values and per-text offsets.
    """

    keys_of: KeyExtractor
    with_values: Callable[[DataFrame], DataFrame]
    summarise: Callable[[np.ndarray, np.ndarray], Columns]
    schema: str


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each ``key`` with its number of occurrences in the corpus, ``n``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        key_counts = _extract_all_keys(batch["text"], extract_keys).value_counts()
        return {"key": key_counts.field("values"), "n": key_counts.field("counts")}

    partial_counts_df = map_slices(
        docs.select("text"), count_batch, "key long, n long", BLOCK_BYTES
    )
    return settle(partial_counts_df.groupBy("key").agg(F.sum("n").alias("n")))


def score(
    docs: DataFrame, scorers: Sequence[Scorer], block_bytes: int | None = None
) -> DataFrame:
    """Add the output columns of all ``scorers``, shuffling the texts only once."""
    blocks = BlockedCorpus(docs, block_bytes)
    num_shards = blocks.count
    scorer_fns = [(scorer.keys_of, scorer.summarise) for scorer in scorers]

    def score_block(block: Block) -> Columns:
        columns = {}
        for scorer_index, (extract_keys, summarise) in enumerate(scorer_fns):
            scorer_responses = block.answers.filter(
                block.answers["scorer"].to_numpy() == scorer_index
            )
            values, _ = unpack(scorer_responses.sort_by("shard")["values"], np.float64)
            table = _summarise_block(
                block.texts, extract_keys, summarise, values, num_shards
            )
            columns.update(zip(table.column_names, table.columns))
        return columns

    response_dfs = (
        _lookup_values(blocks, scorer).withColumn("scorer", F.lit(i))
        for i, scorer in enumerate(scorers)
    )
    schema = ", ".join(scorer.schema for scorer in scorers)
    return blocks.annotate(
        score_block, schema, reduce(lambda a, b: a.union(b), response_dfs)
    )


def unigram_scorer(train_df: DataFrame) -> Scorer:
    """Fit a baseline unigram model with add-one smoothing on ``train_df``.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. The scorer adds
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``base_score``: the sum of
    log10((count + 1) / (train_tokens + distinct tokens + 1)). Words are keyed by their 64-bit hash.
    """
    counts_df = count_keys(train_df, _extract_token_keys)
    total_tokens, vocab_size = counts_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    def with_counts(keys_df: DataFrame) -> DataFrame:
        value = F.coalesce("n", F.lit(0)).cast("double").alias("value")
        return keys_df.join(counts_df, "key", "left").select("shard", "key", value)

    def summarise(counts: np.ndarray, offsets: np.ndarray) -> Columns:
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, total_tokens),
            "base_score": segment_sums(
                np.log10((counts + 1) / (total_tokens + vocab_size + 1)), offsets
            ),
        }

    schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return Scorer(_extract_token_keys, with_counts, summarise, schema)


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(texts).lower().words()
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return keys, lengths_to_offsets(words.counts() + 1)


def _extract_all_keys(texts: pa.Array, extract_keys: KeyExtractor) -> pa.ChunkedArray:
    return pa.chunked_array(
        [extract_keys(text_slice)[0] for text_slice in slice_texts(texts)]
    )


def _order_keys_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct keys by (shard, key), and the sorted shard ids.

    Lookup responses return their values in this same order.
    """
    key_order = np.argsort(keys)
    shard_ids = hash_to_shard(
        mix64(keys[key_order].view(np.uint64)), num_shards
    ).astype(np.min_scalar_type(num_shards))
    shard_order = np.argsort(shard_ids, kind="stable")
    return key_order[shard_order], shard_ids[shard_order]


def _lookup_values(blocks: BlockedCorpus, scorer: Scorer) -> DataFrame:
    num_shards = blocks.count
    extract_keys = scorer.keys_of
    response_schema = arrow_schema(_LOOKUP_RESPONSE_SCHEMA)

    def build_requests(block: Block) -> Columns:
        keys = _extract_all_keys(block.texts, extract_keys).unique().to_numpy()
        order, shard_ids = _order_keys_by_shard(keys, num_shards)
        return build_shard_messages(block.number, shard_ids, keys=keys[order])

    def deduplicate_keys(requests: pa.Table) -> pa.Table:
        keys = pd.unique(unpack(requests["keys"], np.int64)[0])
        return pa.table(
            {"shard": pa.repeat(requests["shard"][0], len(keys)), "key": keys}
        )

    def build_responses(requests: pa.Table, lookup: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["keys"], np.int64)
        values = lookup["value"].to_numpy()[
            pd.Index(lookup["key"].to_numpy()).get_indexer(keys)
        ]
        return to_arrow_table(
            requests.append_column("values", [pack(values, offsets)]), response_schema
        )

    requests_by_shard = blocks.map(build_requests, _LOOKUP_REQUEST_SCHEMA).groupBy(
        "shard"
    )
    lookup_df = scorer.with_values(
        requests_by_shard.applyInArrow(deduplicate_keys, "shard int, key long")
    )
    return requests_by_shard.cogroup(lookup_df.groupBy("shard")).applyInArrow(
        build_responses, _LOOKUP_RESPONSE_SCHEMA
    )


def _summarise_block(
    texts: pa.Array,
    extract_keys: KeyExtractor,
    summarise: Callable,
    response_values: np.ndarray,
    num_shards: int,
) -> pa.Table:
    keys, offsets = zip(*map(extract_keys, slice_texts(texts)))
    chunks = pa.chunked_array(keys).dictionary_encode().chunks
    values = np.empty(len(response_values))
    values[_order_keys_by_shard(chunks[-1].dictionary.to_numpy(), num_shards)[0]] = (
        response_values
    )
    return pa.concat_tables(
        pa.table(summarise(values.take(chunk.indices.to_numpy()), chunk_offsets))
        for chunk, chunk_offsets in zip(chunks, offsets, strict=True)
    )
