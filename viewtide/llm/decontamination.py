"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window is the minimum hash of its k-grams, where k is half the window size.
Adjacent windows usually share a fingerprint, so a text has few of them. Identical windows always
have the same fingerprint, so no shared span of at least one window is missed.

Corpus fingerprints are joined with benchmark fingerprints. Each hit is expanded to the windows that
selected it, these are compared word for word, and the exact matches are merged into spans.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.frames import (
    annotate,
    join_on_text_key,
    materialize_and_clean_up,
    map_slices,
    settle,
    text_key,
    temp_column_name,
)
from viewtide.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from viewtide.llm.texts import LETTER_OR_DIGIT, Texts, Words, rolling_hashes
from viewtide.operators.joins import skew_aware_join

WINDOW_WORDS = 10

_SIEVE_BITS_PER_FINGERPRINT = 1024
_MOST_SIEVE_BITS = 1 << 26
_FINGERPRINTS = "size int, fingerprint long, first_word long, words array<string>"


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. A window is ``window`` consecutive words of an
    item; a shorter item is a single window. A document word is a hit if it lies within an occurrence
    of a window. ``item_ids`` lists the distinct items with a matching window, in ascending order.

    Null texts have no words in either input. An item with a null ID produces hits but is not listed.
    """
    with_counts = annotate(
        docs, lambda texts: {"n_words": _tokenize(texts).counts()}, "n_words long"
    )
    joined = join_on_text_key(
        with_counts,
        materialize_and_clean_up(
            lambda: _find_contaminated_texts(docs, benchmark, window)
        ),
    )
    return joined.withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which :func:`with_contamination` finds no hits, with the schema unchanged."""
    key_col = temp_column_name()
    contaminated_keys = materialize_and_clean_up(
        lambda: _find_contaminated_texts(docs, benchmark, window).select("text_key")
    )
    return docs.join(
        contaminated_keys.toDF(key_col), text_key() == F.col(key_col), "left_anti"
    )


@dataclass(frozen=True)
class _Sieve:
    """A bitmap filter of at most 8 MB that drops most non-matching fingerprints before the join.

    A very large benchmark raises the false positive rate, which affects run time but not results.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int) -> "_Sieve":
        target_bits = max(count, 1) * _SIEVE_BITS_PER_FINGERPRINT
        size = min(_MOST_SIEVE_BITS, 1 << target_bits.bit_length())
        cell = F.shiftright(F.col("fingerprint").bitwiseAND(size - 1), 6).alias("cell")
        bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
        cells = fingerprints.groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(size // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.bits[(fingerprints >> 6) & (len(self.bits) - 1)]
        return (cells >> (fingerprints & 63)) & 1 == 1


_OPEN_SIEVE = _Sieve(np.array([-1]))


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    item_fingerprints = settle(
        map_slices(
            benchmark.select("item_id", "text"),
            lambda batch: _winnow_items(batch, window),
            f"item_id {id_type}, {_FINGERPRINTS}",
        )
    )
    count, sizes = item_fingerprints.agg(F.count("*"), F.collect_set("size")).first()
    sizes, prefilter = sorted({window, *sizes}), _Sieve.of(item_fingerprints, count)

    def winnow_docs(batch: pa.RecordBatch) -> pa.Table:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        fingerprints = pa.concat_tables(
            _winnow(words, hashes, size, prefilter) for size in sizes
        )
        return fingerprints.append_column(
            "text_key", batch["text_key"].take(fingerprints["row"])
        )

    keyed = docs.select(text_key().alias("text_key"), "text")
    candidates = map_slices(keyed, winnow_docs, f"text_key binary, {_FINGERPRINTS}")
    join_keys = ["size", "fingerprint"]
    hits = skew_aware_join(
        candidates,
        item_fingerprints.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    ).distinct()
    item_windows = (
        _expand_to_windows(item_fingerprints).select("window", "item_id").distinct()
    )
    return _merge_into_spans(
        skew_aware_join(_expand_to_windows(hits), item_windows, ["window"])
    )


def _tokenize(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().words(LETTER_OR_DIGIT)


def _winnow_items(batch: pa.RecordBatch, window: int) -> pa.Table:
    """Winnow each benchmark item, capping the window size at the item's length."""
    sizes = np.minimum(_tokenize(batch["text"]).counts(), window)
    tables = []
    for size in {window, *sizes[sizes > 0].tolist()}:
        items = batch.filter(sizes == size)
        words = _tokenize(items["text"])
        fingerprints = _winnow(words, words.hashes(), size, _OPEN_SIEVE)
        tables.append(
            fingerprints.append_column(
                "item_id", items["item_id"].take(fingerprints["row"])
            )
        )
    return pa.concat_tables(tables)


def _winnow(words: Words, hashes: np.ndarray, size: int, prefilter: _Sieve) -> pa.Table:
    """Return each fingerprint passing the filter, with the words of the consecutive windows selecting it."""
    k = (size + 1) // 2
    kgram_hashes = rolling_hashes(hashes, np.arange(len(hashes) - k + 1), k).view(
        np.int64
    )
    n_positions = max(len(hashes) - size + 1, 0)
    min_hashes = reduce(
        np.minimum,
        (kgram_hashes[shift : shift + n_positions] for shift in range(size - k + 1)),
    )

    starts, offsets = words.windows(size)
    min_hashes = min_hashes[starts]
    rows = parent_indices(offsets)
    run_offsets = np.append(
        np.flatnonzero(is_run_start(min_hashes) | is_run_start(rows)), len(starts)
    )
    mask = prefilter.passes(min_hashes[run_offsets[:-1]])
    selected = run_offsets[:-1][mask]
    n_words = np.diff(run_offsets)[mask] + size - 1
    run_words = words.strings(concat_ranges(starts[selected], n_words)).cast(
        pa.string()
    )
    return pa.table(
        {
            "row": rows[selected],
            "size": np.full(len(selected), size),
            "fingerprint": min_hashes[selected],
            "first_word": starts[selected] - words.bounds[rows[selected]],
            "words": to_list_array(run_words, lengths_to_offsets(n_words)),
        }
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with the window's words joined into a string."""
    steps = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
    words = F.slice("words", F.col("step") + 1, F.col("size"))
    return (
        fingerprints.withColumn("step", steps)
        .withColumn("window", F.array_join(words, " "))
        .withColumn("first_word", F.col("first_word") + F.col("step"))
        .drop("fingerprint", "words", "step")
    )


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    """Merge (window, item) matches into spans, one row per text. Each group covers at most one text."""
    window_spec = Window.partitionBy("text_key").orderBy("first_word", "after")
    prev_max_end = F.max("after").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_words = (F.max("after") - F.min("first_word")).alias("n_words")
    ids = F.collect_set("item_id").alias("ids")
    return (
        matches.withColumn("after", F.col("first_word") + F.col("size"))
        .withColumn("opens", F.col("first_word") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("text_key", "span")
        .agg(F.min("first_word").alias("first_word"), n_words, ids)
        .groupBy("text_key")
        .agg(
            F.sum("n_words").alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "hit_spans"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
                "item_ids"
            ),
        )
    )
