"""Test the language models against reference implementations that use exact fractions."""

import math
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import ascii_lower, collect_by_id, make_df, prose, split_words
from viewtide.llm.context_tree import ContextTree
from viewtide.llm.queries import context_tree_scores
from viewtide.llm.scoring import score


def bit_decisions(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) per coded bit."""
    data = ("\n" * depth + " ".join(split_words(ascii_lower(text))) + "\n").encode()
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events):
    """Return the context tree weighting (CTW) probability of a sequence of (context, bit) pairs."""
    bit_counts, kt_estimate = Counter(), Fraction(1)
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    child_probabilities = (
        weighted_probability(
            [(context[1:], bit) for context, bit in events if context[0] == symbol]
        )
        for symbol in {context[0] for context, _ in events}
    )
    return (kt_estimate + math.prod(child_probabilities)) / 2


def log10_probability(text, train_texts, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in bit_decisions(train_text, depth)
    ]
    total = 0.0
    for prefix, context, bit in bit_decisions(text, depth):
        events = [event[1:] for event in train_events if event[0] == prefix]
        probability = weighted_probability(
            [*events, (context, bit)]
        ) / weighted_probability(events)
        total += math.log10(probability)
    return total


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_implementation(spark, many_partitions, depth):
    train_texts = [
        "abra cadabra",
        "Abra  cadabra",
        "a crab, a cab",
        "ärb",
        None,
        "barbara " * 3,
    ]
    texts = ["abra cab", " CADABRA\n", "zé🙂", "", None, *["crab"] * 20]
    model = ContextTree.fit(make_df(spark, enumerate(train_texts)), depth)
    actual = collect_by_id(
        score(make_df(spark, enumerate(texts)), [model.scorer()], block_bytes=150)
    )
    expected = {
        text: log10_probability(text, train_texts, depth) for text in set(texts)
    }
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["score"] == pytest.approx(expected[text])
    assert [actual[doc_id]["n_bytes"] for doc_id in range(5)] == [9, 8, 8, 1, 1]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scorer = ContextTree.fit(make_df(spark, [])).scorer()
    assert score(make_df(spark, [(1, "any")]), [scorer]).first()[
        "bits_per_byte"
    ] == pytest.approx(8)


def test_bits_per_byte_is_lower_for_unseen_prose_than_noise_and_decreases_with_depth(
    spark, rng
):
    train_df = make_df(spark, [(n, prose(rng, 300)) for n in range(100)])
    text = prose(rng, 500)
    docs = make_df(spark, [(0, text), (1, "".join(rng.sample(text, len(text))))])
    shallow, deep = (
        collect_by_id(score(docs, [ContextTree.fit(train_df, d).scorer()]))
        for d in (2, 4)
    )
    assert (
        deep[0]["bits_per_byte"]
        < shallow[0]["bits_per_byte"]
        < 3
        < deep[1]["bits_per_byte"]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_unigram_baseline_matches_reference_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [
        (
            row["doc_id"],
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2,
            [*split_words(ascii_lower(row["text"])), None],
        )
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            True,
        )
        for doc_id, held_out, tokens in docs
    ]
    actual_df = context_tree_scores(spark, folder).withColumn(
        "score", F.col("score").between(-1e9, 0)
    )
    assert_rows_equal(actual_df.drop("n_bytes", "bits_per_byte"), expected)
