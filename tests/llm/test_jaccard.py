"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    apply_random_edits,
    make_df,
    prose,
    split_words,
)
from viewtide.llm import jaccard
from viewtide.llm.incidence import Incidence, connected_components, count_overlaps
from viewtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    with_similarity_classes,
)


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_links(texts, size, threshold):
    shingle_sets = [shingles(text, size) for text in texts]
    min_jaccard = Fraction(str(threshold))
    return {
        (a, b): len(x & y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= min_jaccard * len(x | y)
    }


def component_labels(n_nodes, links):
    labels = list(range(n_nodes))
    while unmerged_links := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture
def texts(rng):
    """Build a near-duplicate cluster and chain, exact duplicates, boilerplate and edge cases."""
    base = prose(rng, 150)
    footer = prose(rng, 40)
    chain = [prose(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(90)]
    with_footer = [f"{prose(rng, rng.randrange(25))} {footer}" for _ in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *with_footer,
        *[chain[3], ""] * 20,
        base.upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (1, 0.5)])
def test_components_and_link_counts_match_brute_force(
    spark, many_partitions, texts, size, threshold
):
    links = brute_force_links(texts, size, threshold)
    config = SimilarityConfig(size, threshold, stripe_rows=16, block_bytes=20_000)
    actual = collect_by_id(
        with_similarity_classes(make_df(spark, enumerate(texts)), config)
    )
    assert len(links) > 500
    for n, component_id in enumerate(component_labels(len(texts), links)):
        expected = (
            len(shingles(texts[n], size)),
            component_id,
            sum(n in link for link in links),
        )
        assert (
            actual[n]["n_shingles"],
            actual[n]["component_id"],
            actual[n]["n_links"],
        ) == expected


def test_similar_pairs_lists_each_pair_of_distinct_texts_once(spark, texts):
    actual = similar_pairs(
        make_df(spark, enumerate(texts)), SimilarityConfig(stripe_rows=16)
    ).collect()
    first_occurrences = {texts.index(text) for text in texts}
    links = brute_force_links(texts, 5, 0.8)
    expected = [
        (*pair, overlap)
        for pair, overlap in links.items()
        if {*pair} <= first_occurrences
    ]
    assert (
        sorted((row["doc_a"], row["doc_b"], row["overlap"]) for row in actual)
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(21)]
    docs = make_df(
        spark, [(n, " ".join(words[:n])) for n in (16, 17, 20)] + [(1, "w0 w20")]
    )
    pairs_df = similar_pairs(docs, SimilarityConfig(1, 0.85)).select(
        "doc_a", "doc_b", "jaccard"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [(16, 17, 16 / 17), (17, 20, 0.85)]


def test_deduplication_keeps_one_row_per_component(spark, texts):
    labels = component_labels(len(texts), brute_force_links(texts, 5, 0.8))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, enumerate(texts)), SimilarityConfig(stripe_rows=8)
    )
    assert collect_by_id(deduplicated_df) == {
        n: {"doc_id": n, "text": texts[n]} for n in set(labels)
    }


@pytest.fixture
def rows_in_tiles(monkeypatch):
    """Record how many rows each ``_multiply`` call sends to its tiles during the test."""
    row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(matrix, stripes, *args):
        row_counts.append(
            stripes.selectExpr("sum(last_partner - first_partner + 1)").first()[0] or 0
        )
        return original_multiply(matrix, stripes, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return row_counts


def test_large_cluster_uses_few_tiles_without_link_counts(spark, rng, rows_in_tiles):
    base = prose(rng, 150)
    texts = [f"{base} end{n}" for n in range(300)] + [
        apply_random_edits(rng, base, n) for n in (3, 4, 5, 6)
    ]
    docs = make_df(spark, enumerate(texts))
    actual = collect_by_id(
        with_similarity_classes(
            docs, SimilarityConfig(stripe_rows=8), count_links=False
        )
    )
    expected = component_labels(len(texts), brute_force_links(texts, 5, 0.8))
    assert [actual[n]["component_id"] for n in sorted(actual)] == expected
    assert sum(rows_in_tiles) < 10 * len(texts)


def assert_components_and_link_counts(spark, texts, config):
    links = brute_force_links(texts, config.shingle_words, config.threshold)
    degrees = Counter(node for link in links for node in link)
    actual = collect_by_id(
        with_similarity_classes(make_df(spark, enumerate(texts)), config)
    )
    expected = [
        (label, degrees[n])
        for n, label in enumerate(component_labels(len(texts), links))
    ]
    assert [
        (actual[n]["component_id"], actual[n]["n_links"]) for n in sorted(actual)
    ] == expected


def test_link_counting_in_large_dense_clusters_uses_few_tiles(
    spark, rng, rows_in_tiles
):
    suffix_base = prose(rng, 150)
    edit_base = prose(rng, 300)
    texts = [f"{suffix_base} end{n}" for n in range(300)]
    texts += [apply_random_edits(rng, edit_base, rng.randint(1, 2)) for _ in range(300)]
    texts += [apply_random_edits(rng, suffix_base, n) for n in (3, 4, 5, 6)] + texts[
        :20
    ]
    assert_components_and_link_counts(spark, texts, SimilarityConfig(stripe_rows=8))
    assert sum(rows_in_tiles) < 5 * len(texts)


def test_rows_on_both_sides_of_clique_bound_are_counted_once(spark, rng):
    def make_variant(words):
        return " ".join(
            rng.sample(words, rng.randint(32, 40))
            + rng.sample(rare_words, rng.randrange(3))
        )

    words = [f"w{n}" for n in range(44)]
    rare_words = [f"r{n}" for n in range(12)]
    texts = [
        make_variant(rng.choice([words[:40], words[:40], words[4:]]))
        for _ in range(200)
    ]
    assert_components_and_link_counts(
        spark, texts + texts[:30], SimilarityConfig(1, 0.8, stripe_rows=24)
    )


def test_templated_pages_below_threshold_use_no_tiles(spark, rng, rows_in_tiles):
    template = prose(rng, 170)
    texts = [template + "".join(f" own{n}.{k}" for k in range(30)) for n in range(100)]
    assert (
        with_similarity_classes(make_df(spark, enumerate(texts)))
        .where("n_links > 0")
        .isEmpty()
    )
    assert rows_in_tiles == [0]


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A  b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
        (5, None),
    ]
    actual = sorted(
        map(tuple, drop_near_duplicates(make_df(spark, rows * 2)).collect()), key=str
    )
    assert actual == [(2, "a b"), (2, "d"), (5, None), (5, None), (None, "c")]


def test_count_overlaps_matches_matmul_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = np.repeat([0.003, 0.6], 4500)
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (70, 90))
    actual = count_overlaps(
        *(Incidence(len(matrix), *np.nonzero(matrix)) for matrix in (left, right))
    )
    assert np.array_equal(actual, left.astype(float) @ right.T)


def test_connected_components_within_tile_match_brute_force():
    src, dst = np.random.default_rng(1).integers(200, size=(2, 150))
    assert connected_components(200, src, dst).tolist() == component_labels(
        200, list(zip(src, dst))
    )
