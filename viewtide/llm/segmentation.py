"""SentencePiece n-best encoding and decoding of whole texts.

A text is split into *words* at boundaries that no piece can span: most spaces and punctuation marks,
and between most characters in scripts written without spaces. The text's lattice is a chain of word
lattices, so the forward pass runs once per distinct word in a slice. Only the ``n - 1`` words with the
smallest margin between their best and second-best paths can vary among the text's n best paths,
because changing any other word scores worse than each of those changes. The backward search
therefore only runs over the chain of these words.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import Columns, annotate
from viewtide.llm.lattice import Lattice, Path
from viewtide.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_by_size,
    concat_ranges,
    segment_sums,
)
from viewtide.llm.texts import SLICE_BYTES, to_binary_array, to_utf8_bytes
from viewtide.llm.vocabulary import Vocabulary

N_BEST = 4

_RESULT_SCHEMA = """
    ids array<int>, n_pieces long, log_prob double, lossless boolean,
    runners_up array<struct<
        log_prob: double, edits: array<struct<at: int, n_replaced: int, ids: array<int>>>>>
"""


class _EncodedWord(NamedTuple):
    """A word's length in bytes, the index of its first piece in the text, and its best piece ids."""

    size: int
    at: int
    ids: list[int]


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """Add the best segmentation (``ids``, ``n_pieces``, ``log_prob``) and alternatives (``runners_up``).

    There are up to ``n_best - 1`` alternatives, sorted best first. They differ from the best in only
    a few words, so they are stored as edits, which :func:`get_segmentation_ids` applies. ``lossless``
    is true if the ids decode to exactly the input text, which always holds for a model with byte
    fallback and no input normalization. A null or empty text has no ids, a log probability of 0 and
    no alternatives. Tie-breaking is deterministic, regardless of where a text occurs.
    """
    if n_best < 1:
        raise ValueError("Ask for at least one segmentation.")
    return annotate(
        docs,
        lambda texts: _encode(texts, vocabulary, n_best),
        _RESULT_SCHEMA,
        2 * SLICE_BYTES,
    )


def get_segmentation_ids(rank: Column | int) -> Column:
    """Return the ids of an encoded text's segmentation at the 1-based ``rank``, or null if absent.

    Pass a random ``rank`` to sample segmentations for subword regularization.
    """

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["n_replaced"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    edits = F.get("runners_up", F.lit(rank) - 2)["edits"]
    return F.when(F.lit(rank) == 1, F.col("ids")).otherwise(
        F.aggregate(F.reverse(edits), F.col("ids"), apply_edit)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control ids are skipped, null and unknown ids decode to the model's unknown-piece marker, and
    byte pieces that are not valid UTF-8 decode to U+FFFD.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in split_by_size(lengths + 1, SLICE_BYTES // 4):
                flat_ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                texts = vocabulary.decode(
                    flat_ids, lengths_to_offsets(lengths[row_slice])
                )
                null_mask = batch[row_slice].is_null().to_numpy(zero_copy_only=False)
                yield pa.array(
                    [t.decode(errors="replace") for t in texts], pa.string(), null_mask
                )

    return F.arrow_udf(evaluate, "string")(ids)


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> Columns:
    words, offsets = _split_words(vocabulary.normalize(texts), vocabulary)
    dict_encoded = words.dictionary_encode()
    word_codes = dict_encoded.indices.to_numpy().astype(np.intp)
    lattice = Lattice(
        dict_encoded.dictionary, np.arange(len(dict_encoded.dictionary) + 1), vocabulary
    )
    pieces, piece_offsets, margins = lattice.best_paths()

    n_pieces = np.diff(piece_offsets)[word_codes]
    ids = pieces[concat_ranges(piece_offsets[word_codes], n_pieces)]
    id_offsets = lengths_to_offsets(n_pieces)
    log_probs = segment_sums(lattice.best[lattice.last][word_codes], offsets)

    candidate_indices, candidate_offsets = _select_lowest_margin_words(
        margins, word_codes, offsets, n_best - 1
    )
    positions = (
        id_offsets[candidate_indices]
        - id_offsets[offsets][parent_indices(candidate_offsets)]
    )
    best_ids = to_list_array(ids, id_offsets).take(candidate_indices).to_pylist()
    candidate_words = words.take(candidate_indices)
    encoded_words = list(
        map(
            _EncodedWord,
            pc.binary_length(candidate_words).to_pylist(),
            positions.tolist(),
            best_ids,
        )
    )
    chains = [
        encoded_words[start:end] for start, end in pairwise(candidate_offsets.tolist())
    ]
    paths = Lattice(candidate_words, candidate_offsets, vocabulary).n_best(n_best)
    search_results = zip(chains, paths, log_probs.tolist())

    decoded_texts = vocabulary.decode(ids, id_offsets[offsets])
    return {
        "ids": to_list_array(ids, id_offsets[offsets]),
        "n_pieces": np.diff(id_offsets[offsets]),
        "log_prob": log_probs,
        "lossless": [
            decoded == text
            for decoded, text in zip(decoded_texts, to_utf8_bytes(texts))
        ],
        "runners_up": [
            _build_alternative_paths(*result)[: n_best - 1] for result in search_results
        ],
    }


def _split_words(
    texts: list[bytes], vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with the per-text offsets."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = vocabulary.gaps(np.frombuffer(data, np.uint8))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _select_lowest_margin_words(
    margins: np.ndarray, word_codes: np.ndarray, offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of each text's ``max_words`` lowest-margin words, and per-text offsets."""
    unique_margins, margin_ranks = np.unique(margins, return_inverse=True)
    order = np.argsort(
        parent_indices(offsets) * len(unique_margins) + margin_ranks[word_codes],
        kind="stable",
    )
    n_selected = np.minimum(np.diff(offsets), max_words)
    return np.sort(order[concat_ranges(offsets[:-1], n_selected)]), lengths_to_offsets(
        n_selected
    )


def _build_alternative_paths(
    chain: list[_EncodedWord], paths: list[Path], log_prob: float
) -> list[dict]:
    """Convert paths over a word chain to edits of the best segmentation, skipping any identical to it."""
    word_starts = list(accumulate((word.size for word in chain), initial=0))
    alternatives = []
    for path in paths:
        piece_ranges = pairwise(
            bisect_left(path.starts, start) for start in word_starts
        )
        edits = [
            {"at": word.at, "n_replaced": len(word.ids), "ids": path.pieces[start:end]}
            for word, (start, end) in zip(chain, piece_ranges)
            if path.pieces[start:end] != word.ids
        ]
        if edits:
            alternatives.append(
                {"log_prob": log_prob - paths[0].score + path.score, "edits": edits}
            )
    return alternatives
