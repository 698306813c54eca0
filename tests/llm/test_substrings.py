"""Test substring deduplication and the count-min sketch against exact brute-force counts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_df,
    prose,
    split_words,
)
from viewtide.llm import countmin
from viewtide.llm.blocks import BlockedCorpus
from viewtide.llm.substrings import remove_repeated_passages
from viewtide.llm.texts import Texts


def removed_positions(texts, window_size):
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            i + k
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(window_size)
        }
        for doc_windows in windows
    ]


def assert_matches_brute_force(spark, texts, window_size):
    actual = collect_by_id(
        remove_repeated_passages(
            make_df(spark, enumerate(texts)), window_size, block_bytes=8000
        )
    )
    for n, (text, removed) in enumerate(
        zip(texts, removed_positions(texts, window_size))
    ):
        words, row = split_words(text), actual[n]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        spans = row["removed_spans"]
        assert {
            s["first_word"] + k for s in spans for k in range(s["n_words"])
        } == removed
        assert removed or row["text"] == text


@pytest.fixture
def texts(rng):
    passage = prose(rng, 50)
    duplicate = prose(rng, 45)
    base = prose(rng, 200)
    with_passage = [
        f"{prose(rng, rng.randrange(30))} {passage}\n{prose(rng, 20)}"
        for _ in range(25)
    ]
    unique = [prose(rng, rng.randrange(1, 150)) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS,
        *with_passage,
        *unique,
        *[duplicate, None] * 30,
        base,
        apply_random_edits(rng, base, 4),
        unique[0],
    ]


@pytest.mark.parametrize("size", [1, 3, 35])
def test_removes_exactly_the_repeated_windows(spark, many_partitions, texts, size):
    assert_matches_brute_force(spark, texts, size)


def test_saturated_sketch_does_not_change_results(spark, texts, monkeypatch):
    monkeypatch.setattr(countmin, "ROWS", 1)
    monkeypatch.setattr(countmin, "COUNTERS_PER_ENTRY", 1)
    assert_matches_brute_force(spark, texts, 8)


def test_preserves_whitespace_around_removed_spans(spark):
    docs = make_df(spark, [(1, " keep\tthis  a b c and\n\nthat a b c "), (2, "a b")])
    actual = collect_by_id(remove_repeated_passages(docs, window=3))
    assert [actual[n]["text"] for n in (1, 2)] == [" keep\tthis  and\n\nthat ", "a b"]


def test_texts_are_shuffled_once(spark, sample_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_sketch_never_underestimates_and_rarely_overestimates(spark, rng):
    texts = [
        " ".join(str(rng.randrange(60_000)) for _ in range(200)) for _ in range(100)
    ]
    blocks = BlockedCorpus(make_df(spark, enumerate(texts)), block_bytes=20_000)
    n_shards = blocks.count

    def hash_words(block):
        return Texts.of(block.texts).words().hashes()

    def estimate_counts(block):
        hashes = hash_words(block)
        return {
            "hash": hashes.view(np.int64),
            "estimate": countmin.make_count_estimator(block, n_shards)(hashes),
        }

    sketch = countmin.build_count_min_sketch(blocks, hash_words)
    rows = blocks.map(estimate_counts, "hash long, estimate long", sketch).collect()
    exact_counts = Counter(row["hash"] for row in rows)
    errors = np.array([row["estimate"] - exact_counts[row["hash"]] for row in rows])
    assert n_shards > 3 and len(rows) == 20_000
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02
