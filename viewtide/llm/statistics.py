"""Language-agnostic text statistics and the ratio features used by quality models."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.frames import Columns, annotate
from viewtide.llm.ragged import parent_indices, segment_sums
from viewtide.llm.texts import Texts, Words, byte_class, mix64, rolling_hashes

REPEAT_WINDOW = 3

# A UTF-8 character has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES_BY_COUNT = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,;:]"),
    "n_exclamations": byte_class(rb"[!?]"),
}
_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES_BY_COUNT,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_stutters",
    "n_non_words",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)

# Maps each feature to its (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "non_word_share": ("n_non_words", "n_words"),
}
FEATURES = ("log_words", *RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNT_COLUMNS` for each full text; all are 0 for a null or empty text.

    Words are split on ASCII whitespace and compared without normalization.

    * ``word_chars``: characters in words. ``n_symbols``: characters in ``#*$%&|<>``.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``n_stutters``: words equal to the previous word.
    * ``n_non_words``: words that do not start with a letter.
    """
    return annotate(docs, count, COUNTS_SCHEMA)


def count(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNT_COLUMNS` for a slice of texts."""
    texts = Texts.of(column)
    words = texts.words()
    # Salt each hash with its text index so that duplicates only match within the same text.
    hashes = mix64(words.hashes() + mix64(words.owners().view(np.uint64)))
    window_starts, _ = words.windows(REPEAT_WINDOW)
    is_repeated = pd.Index(
        rolling_hashes(hashes, window_starts, REPEAT_WINDOW)
    ).duplicated(keep=False)
    equals_previous = np.zeros(len(hashes), bool)
    equals_previous[1:] = hashes[1:] == hashes[:-1]
    lines = _get_non_blank_lines(words)
    line_hashes = lines.hashes() + mix64(parent_indices(lines.bounds).view(np.uint64))
    return {
        "n_words": words.counts(),
        **{
            name: segment_sums(texts.marks(byte_table), texts.bounds)
            for name, byte_table in _BYTE_CLASSES_BY_COUNT.items()
        },
        "n_lines": lines.counts(),
        "n_dup_lines": lines.per_text(pd.Index(line_hashes).duplicated()),
        "n_repeat_words": words.per_text(
            words.covered(window_starts[is_repeated], REPEAT_WINDOW)
        ),
        "n_distinct_words": words.per_text(~pd.Index(hashes).duplicated()),
        "n_stutters": words.per_text(equals_previous),
        "n_non_words": words.per_text(~texts.marks(_LETTER)[words.starts]),
    }


def features(counts: Columns | pa.Table) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. A ratio with a zero denominator is 0."""
    columns = {name: np.asarray(counts[name], np.float64) for name in COUNT_COLUMNS}
    ratios = (
        columns[numerator] / np.maximum(columns[denominator], 1)
        for numerator, denominator in RATIOS.values()
    )
    return np.column_stack([np.log1p(columns["n_words"]), *ratios])


def _get_non_blank_lines(words: Words) -> Words:
    texts = words.texts
    ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    return Words(
        texts,
        starts[has_words],
        ends[has_words],
        np.searchsorted(starts[has_words], texts.bounds),
    )
