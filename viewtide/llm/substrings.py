"""Exact substring deduplication with a count-min sketch prefilter.

1. Count all word windows in a count-min sketch, shuffling four bytes per window.
2. Group the candidate duplicates by a 128-bit fingerprint and count them exactly. The sketch has
   no false negatives, so the candidates include every true duplicate.
3. Remove the words covered by the confirmed duplicate windows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.blocks import (
    Block,
    BlockedCorpus,
    build_shard_messages,
    pack,
    hash_to_shard,
    unpack,
)
from viewtide.llm.countmin import make_count_estimator, build_count_min_sketch
from viewtide.llm.frames import Columns, arrow_schema, to_arrow_table, temp_column_name
from viewtide.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    segment_sums,
)
from viewtide.llm.texts import (
    Texts,
    Words,
    to_binary_array,
    rolling_hashes,
    slice_texts,
)

WINDOW_WORDS = 35

_FINGERPRINT_DTYPE = np.dtype("V16")
_CANDIDATES_SCHEMA = "block int, shard int, fingerprints binary, twice binary"
_CONFIRMED_SCHEMA = "block int, fingerprints binary"
_RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<first_word: long, n_words: long>>
"""


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a
    document and in duplicate rows also count. Duplicates are detected on the original input, and
    every occurrence is removed, including the first. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (zero-based word positions).

    Each span is removed with its trailing whitespace; the rest of the text is preserved byte for
    byte. Null and empty texts, and those shorter than a window, are returned unchanged.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    has_text_col = temp_column_name()
    blocks = BlockedCorpus(
        docs.withColumn(has_text_col, F.col("text").isNotNull()), block_bytes
    )
    num_shards = blocks.count
    confirmed_arrow_schema = arrow_schema(_CONFIRMED_SCHEMA)

    sketch = build_count_min_sketch(blocks, lambda block: _hash_windows(block, window))
    candidates_df = blocks.map(
        lambda block: _find_duplicate_candidates(block, window, num_shards),
        _CANDIDATES_SCHEMA,
        sketch,
    )
    confirmed_df = candidates_df.groupBy("shard").applyInArrow(
        lambda shard: to_arrow_table(
            _confirm_duplicates(shard), confirmed_arrow_schema
        ),
        _CONFIRMED_SCHEMA,
    )
    deduplicated_df = blocks.annotate(
        lambda block: _remove_block_duplicates(block, window),
        _RESULT_SCHEMA,
        confirmed_df,
    )
    return deduplicated_df.withColumn(
        "text", F.when(F.col(has_text_col), F.col("text"))
    ).drop(has_text_col)


def _tokenize_block(block: Block) -> list[Words]:
    """Tokenize a block slice by slice. Duplicated texts appear twice, enough to detect repeats."""
    texts = pa.concat_arrays([block.texts, block.texts.filter(block.copies > 1)])
    return [Texts.of(part).words() for part in slice_texts(texts)]


def _hash_windows(block: Block, window: int) -> np.ndarray:
    return np.concatenate(
        [
            rolling_hashes(words.hashes(), words.windows(window)[0], window)
            for words in _tokenize_block(block)
        ]
    )


def _fingerprint_windows(words: Words, window: int) -> np.ndarray:
    """Return two independent hashes per window. The first is the one counted in the sketch."""
    window_starts, _ = words.windows(window)
    return np.column_stack(
        [rolling_hashes(words.hashes(seed), window_starts, window) for seed in (0, 1)]
    )


def _fingerprints_to_arrow(fingerprints: np.ndarray) -> pa.Array:
    data = pa.py_buffer(fingerprints.tobytes())
    return pa.Array.from_buffers(
        pa.binary(_FINGERPRINT_DTYPE.itemsize), len(fingerprints), [None, data]
    )


def _find_duplicate_candidates(block: Block, window: int, num_shards: int) -> Columns:
    """Return the distinct windows flagged by the sketch, and whether each repeats in this block."""
    estimate_counts = make_count_estimator(block, num_shards)
    slice_fingerprints = (
        _fingerprint_windows(words, window) for words in _tokenize_block(block)
    )
    candidates = np.concatenate(
        [part[estimate_counts(part[:, 0]) > 1] for part in slice_fingerprints]
    )
    group_ids = (
        _fingerprints_to_arrow(candidates).dictionary_encode().indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        group_ids, return_index=True, return_counts=True
    )
    order = np.argsort(candidates[first_indices, 0])
    distinct = candidates[first_indices[order]]
    return build_shard_messages(
        block.number,
        hash_to_shard(distinct[:, 0], num_shards),
        fingerprints=distinct.ravel().view(_FINGERPRINT_DTYPE),
        twice=counts[order] > 1,
    )


def _confirm_duplicates(candidates: pa.Table) -> Columns:
    fingerprints, offsets = unpack(candidates["fingerprints"], _FINGERPRINT_DTYPE)
    group_ids = (
        _fingerprints_to_arrow(fingerprints).dictionary_encode().indices.to_numpy()
    )
    in_multiple_blocks = np.bincount(group_ids)[group_ids] > 1
    duplicate_indices = np.flatnonzero(
        in_multiple_blocks | unpack(candidates["twice"], bool)[0]
    )
    return {
        "block": candidates["block"],
        "fingerprints": pack(
            fingerprints[duplicate_indices], np.searchsorted(duplicate_indices, offsets)
        ),
    }


def _remove_block_duplicates(block: Block, window: int) -> pa.Table:
    confirmed = _fingerprints_to_arrow(
        unpack(block.answers["fingerprints"], _FINGERPRINT_DTYPE)[0]
    )
    parts = []
    for texts in slice_texts(block.texts):
        words = Texts.of(texts).words()
        is_duplicate = pc.is_in(
            _fingerprints_to_arrow(_fingerprint_windows(words, window)), confirmed
        )
        window_starts = words.windows(window)[0][
            is_duplicate.to_numpy(zero_copy_only=False)
        ]
        parts.append(
            pa.table(_remove_words(words, words.covered(window_starts, window)))
        )
    return pa.concat_tables(parts)


def _remove_words(words: Words, is_removed: np.ndarray) -> Columns:
    texts, text_indices = words.texts, words.owners()
    run_offsets = np.append(
        np.flatnonzero(is_run_start(is_removed) | is_run_start(text_indices)),
        len(is_removed),
    )
    is_removed_run = is_removed[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_removed_run]
    span_ends = run_offsets[1:][is_removed_run]
    span_text_indices = text_indices[span_starts]
    span_offsets = np.searchsorted(span_starts, words.bounds)

    separator_positions = texts.bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
    byte_lengths = (
        np.minimum(next_word_starts, separator_positions[span_text_indices])
        - words.starts[span_starts]
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[separator_positions] = keep_mask[
        concat_ranges(words.starts[span_starts], byte_lengths)
    ] = False
    cleaned_offsets = lengths_to_offsets(
        np.diff(texts.bounds) - 1 - segment_sums(byte_lengths, span_offsets)
    )
    spans = to_struct_array(
        first_word=span_starts - words.bounds[span_text_indices],
        n_words=span_ends - span_starts,
    )
    cleaned_texts = to_binary_array(
        np.frombuffer(texts.data, np.uint8)[keep_mask], cleaned_offsets
    )
    return {
        "text": cleaned_texts.view(pa.large_string()),
        "n_words": words.counts(),
        "n_removed": words.per_text(is_removed),
        "removed_spans": to_list_array(spans, span_offsets),
    }
