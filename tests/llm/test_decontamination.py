"""Test winnowing against a brute-force search for every benchmark n-gram at every position."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_df,
    prose,
    split_words,
)
from viewtide.llm import decontamination
from viewtide.llm.decontamination import drop_contaminated, with_contamination


def words(text):
    return split_words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def hits(text, items, window):
    doc_words = words(text)
    positions = set()
    item_ids = []
    for item_id, item in enumerate(map(words, items)):
        size = min(window, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if item
        }
        starts = [
            i for i in range(len(doc_words)) if tuple(doc_words[i : i + size]) in ngrams
        ]
        positions |= {start + k for start in starts for k in range(size)}
        item_ids += [item_id] * bool(starts)
    return positions, item_ids


def assert_matches_brute_force(spark, texts, items, window):
    benchmark = make_df(spark, enumerate(items), "item_id text")
    actual = collect_by_id(
        with_contamination(make_df(spark, enumerate(texts)), benchmark, window)
    )
    for doc_id, text in enumerate(texts):
        (positions, item_ids), row = hits(text, items, window), actual[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(words(text)), len(positions))
        assert (row["item_ids"], row["contaminated"]) == (item_ids, bool(positions))
        spans = row["hit_spans"]
        assert {
            s["first_word"] + k for s in spans for k in range(s["n_words"])
        } == positions
        assert len(spans) == sum(
            position - 1 not in positions for position in positions
        )
    assert 0 < sum(row["contaminated"] for row in actual.values()) < len(texts)


@pytest.mark.parametrize("sieve_bits", [64, 1 << 26], ids=["full sieve", "roomy sieve"])
def test_detects_every_full_window_match(spark, rng, monkeypatch, sieve_bits):
    monkeypatch.setattr(decontamination, "_MOST_SIEVE_BITS", sieve_bits)
    items = [prose(rng, size) for size in (*range(3, 12), 30, 40, 60)] + [
        None,
        "...",
        "ONE",
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(300):
        item_words = words(rng.choice(items[:12]))
        start = rng.randrange(len(item_words)) * rng.randint(0, 1)
        excerpt = "-".join(item_words[start : start + rng.randint(8, 13)])
        texts.append(
            f"{prose(rng, rng.randrange(9))} {excerpt}! {prose(rng, rng.randrange(9))}"
        )
    assert_matches_brute_force(spark, texts + texts[-20:], items + items[-5:], 10)


@pytest.mark.parametrize("window", [4, 7])
def test_repetitive_texts_with_many_tied_fingerprints(
    spark, many_partitions, rng, window
):
    texts = [" ".join(rng.choices("aab", k=rng.randrange(25))) for _ in range(200)]
    assert_matches_brute_force(
        spark, texts, ["a " * 12, "a b " * 6, "b a a b b a b a b"], window
    )


def test_drops_only_contaminated_rows(spark):
    docs = make_df(
        spark,
        [(1, "What is 2+2?"), (1, "what is two"), (None, None), (2, "WHAT is 2 2")],
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, [(1, "what is 2 + 2")], "item_id text")
    )
    assert sorted(map(tuple, clean_df.collect()), key=str) == [
        (1, "what is two"),
        (None, None),
    ]
