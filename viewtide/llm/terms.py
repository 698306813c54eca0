"""Term counting (words and their stems) and selection of terms that predict a label.

A stem is a prefix of a longer word: ``idiot*`` matches "idiots" and "idiotic", but not "idiot".
Stems let a lexicon cover inflected and compound forms without language-specific rules.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import Columns, annotate, map_slices, settle
from viewtide.llm.ragged import to_list_array
from viewtide.llm.texts import LETTER_OR_DIGIT, Texts
from viewtide.llm.training import collect_sample

STEM_LENGTHS = range(3, 8)
MIN_SALIENT_FREQUENCY = 0.004

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
# Upper bound on the expected number of false positives in term selection.
_LUCKY_TERMS = 10
_TERM_STATS_SCHEMA = "term string, least int, n double, hits double"


def is_salient(
    counts: np.ndarray, n_words: np.ndarray, min_count: int = 1
) -> np.ndarray:
    """Check counts against a length-scaled threshold, since long texts contain almost any word."""
    return counts >= np.maximum(min_count, MIN_SALIENT_FREQUENCY * n_words)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix: ``terms[i]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "TermCounts":
        """Count the ``vocabulary`` terms in a slice of texts, or all terms if it is omitted."""
        words = Texts.of(texts).lower().words(LETTER_OR_DIGIT)
        encoded = words.strings().dictionary_encode()
        forms = _expand_with_stems(encoded.dictionary.cast(pa.string()))
        vocabulary = forms.drop_null().unique() if vocabulary is None else vocabulary
        term_lookup = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
        term_lookup = term_lookup.reshape(1 + len(STEM_LENGTHS), -1)

        word_ids = encoded.indices.to_numpy()
        matched_indices = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
        term_ids = term_lookup[:, word_ids[matched_indices]]
        packed_keys = (words.owners()[matched_indices] << 32 | term_ids)[term_ids >= 0]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return cls(
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts,
            words.counts(),
            vocabulary,
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per matrix entry, by text."""
        return np.bincount(self.rows, values, len(self.n_words))

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per matrix entry, by term."""
        return np.bincount(self.terms, values, len(self.vocabulary))


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length; null where a word is too short."""
    words = pc.utf8_lower(pc.utf8_trim(words, _UNICODE_PUNCTUATION))
    lengths, forms = pc.utf8_length(words), [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def collect_term_counts(
    sample_df: DataFrame, terms: Sequence[str], limit: int
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    """Collect the counts of ``terms``, ``target`` and ``weight`` for at most ``limit`` texts."""
    vocabulary = pa.array(terms, pa.string())

    def count_terms(texts: pa.Array) -> Columns:
        term_counts = TermCounts.of(texts, vocabulary)
        offsets = np.searchsorted(term_counts.rows, np.arange(len(texts) + 1))
        list_columns = {
            name: to_list_array(getattr(term_counts, name), offsets)
            for name in ("terms", "counts")
        }
        return list_columns | {"n_words": term_counts.n_words}

    counts_df = annotate(
        sample_df, count_terms, "terms array<int>, counts array<int>, n_words long"
    )
    table = collect_sample(
        counts_df.select("terms", "counts", "n_words", "target", "weight"), limit
    )
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    flattened = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    counts = TermCounts(
        row_indices, *flattened, table["n_words"].to_numpy(), vocabulary
    )
    return counts, table["target"].to_numpy(), table["weight"].to_numpy()


def find_predictive_terms(sample_df: DataFrame, min_precision: float) -> list[str]:
    """Return all terms that predict a high ``target`` in a sample, most significant first.

    Each term is evaluated on the texts where it is salient, and on the subset where it occurs at
    least twice. In either group it needs a mean target of at least ``min_precision``, and a
    likelihood ratio against the base rate that passes a threshold corrected for multiple testing.
    Texts are weighted by ``weight``, so that duplicates need not count as independent evidence.
    """

    def compute_term_stats(batch: pa.RecordBatch) -> pa.Table:
        term_counts = TermCounts.of(batch["text"])
        targets, weights = (
            batch[name].to_numpy()[term_counts.rows] for name in ("target", "weight")
        )
        parts = []
        for min_count in (1, 2):
            salient_weights = weights * is_salient(
                term_counts.counts, term_counts.n_words[term_counts.rows], min_count
            )
            support = term_counts.per_term(salient_weights)
            hits = term_counts.per_term(salient_weights * targets)
            part = {
                "term": term_counts.vocabulary,
                "least": np.full(len(support), min_count),
                "n": support,
                "hits": hits,
            }
            parts.append(pa.table(part).filter(support > 0))
        return pa.concat_tables(parts)

    candidates_df = settle(
        map_slices(
            sample_df.select("text", "target", "weight"),
            compute_term_stats,
            _TERM_STATS_SCHEMA,
        )
        .groupBy("term", "least")
        .agg(F.round(F.sum("n"), 6).alias("n"), F.round(F.sum("hits"), 6).alias("hits"))
        .where("hits > 1.5")
    )
    mean_target = F.sum(F.col("weight") * F.col("target")) / F.sum("weight")
    base_rate = sample_df.agg(mean_target).first()[0]
    num_candidates = candidates_df.count()
    if not num_candidates or base_rate == 1:
        return []

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return F.coalesce(count * F.log(count / F.col("n") / expected_rate), F.lit(0))

    hits = F.col("hits")
    log_likelihood_ratio = F.round(
        weighted_log_ratio(hits, base_rate)
        + weighted_log_ratio(F.col("n") - hits, 1 - base_rate),
        6,
    )
    predictive_df = (
        candidates_df.where(hits / F.col("n") >= max(min_precision, base_rate))
        .groupBy("term")
        .agg(F.max(log_likelihood_ratio).alias("evidence"))
        .where(F.col("evidence") >= math.log(1 + num_candidates / _LUCKY_TERMS))
        .orderBy(F.desc("evidence"), "term")
    )
    return [row["term"] for row in predictive_df.collect()]
