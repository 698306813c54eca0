"""Tests for the gradient-boosted quality rules and the positive-unlabelled classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, make_df, junk, prose
from viewtide.llm.boosting import fit_forest
from viewtide.llm.quality_classifier import QualityClassifier, minimise_risk
from viewtide.llm.quality_rules import apply_rules, fit_rules
from viewtide.llm.queries import quality_scores, read_labels, read_texts
from viewtide.llm.statistics import with_statistics
from viewtide.llm.training import in_fold, is_sampled, sigmoid, with_sampled_labels


def make_mixed_texts(rng, count, good_share):
    """Generate texts where the first ``good_share`` fraction is prose and the rest is junk."""
    generators = [prose if n < good_share * count else junk for n in range(count)]
    return [generate(rng, rng.randint(60, 200)) for generate in generators]


def accuracy_by_label(df, prediction_col):
    accuracy = F.avg((F.col(prediction_col).cast("int") == F.col("label")).cast("int"))
    return dict(df.groupBy("label").agg(accuracy).collect())


@pytest.fixture(scope="module")
def wavy():
    """Labels that rise non-monotonically with feature 0, fall with 1, and peak in feature 2."""
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (6000, 3))
    logits = (
        features[:, 0]
        + 2 * np.sin(3 * features[:, 0])
        - features[:, 1]
        + 3
        - features[:, 2] ** 2
    )
    return features, (rng.random(len(features)) < sigmoid(logits)).astype(float)


def test_vectorised_margins_match_tree_traversal(wavy):
    features, labels = wavy
    forest = fit_forest(features[:5000], labels[:5000], [0, 0, 0])

    def leaf_value(node, row):
        while forest.child[node] != node:
            node = forest.child[node] + int(
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected = [
        sum(leaf_value(root, row) for root in forest.roots) for row in features[:50]
    ]
    assert forest.margins(features[:50]) - forest.bias == pytest.approx(expected)
    assert np.mean((forest.margins(features[5000:]) > 0) == labels[5000:]) > 0.85


@pytest.mark.parametrize(
    ("directions", "monotone"), [([1, -1, 0], True), ([0, 0, 0], False)]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(wavy, directions, monotone):
    features, labels = wavy
    forest = fit_forest(features, labels, directions)
    grid = np.linspace(-4, 4, 200)
    for feature, sign in ((0, 1), (1, -1)):
        grid_features = np.repeat(features[:100], len(grid), axis=0)
        grid_features[:, feature] = np.tile(grid, 100)
        deltas = np.diff(forest.margins(grid_features).reshape(100, -1))
        assert (sign * deltas >= -1e-12).all() == monotone


def test_statistics_match_hand_computed_values(spark):
    row = with_statistics(
        make_df(spark, [(1, "Ça va? 42 #1\n \nx y z z\n \nx y z z")])
    ).first()
    assert row.asDict() | {"text": ""} == {
        "doc_id": 1,
        "text": "",
        "n_words": 12,
        "word_chars": 17,
        "n_symbols": 1,
        "n_capitals": 0,
        "n_digits": 3,
        "n_stops": 0,
        "n_exclamations": 1,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "n_distinct_words": 7,
        "n_stutters": 2,
        "n_non_words": 2,
    }


def test_without_labels_only_base_rules_apply_at_exact_thresholds(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([*(f"w{n}" for n in range(n_unique)), *["la"] * n_repeated])

    docs = make_df(
        spark,
        enumerate(
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(25, 25),
                make_text(25, 26),
                None,
            ]
        ),
    )
    actual = collect_by_id(
        apply_rules(docs, fit_rules(docs, make_df(spark, [], "doc_id label")))
    )
    assert [actual[n]["kept"] for n in range(5)] == [False, True, True, False, False]


def test_boosted_rules_classify_held_out_documents(spark, large_dir):
    docs = read_texts(spark, large_dir)
    labels = read_labels(spark, large_dir, "quality")
    classified = apply_rules(
        docs, fit_rules(docs, labels.where(~in_fold(2, 0)), sample_rows=1500)
    )
    held_out = classified.where(~F.col("base_failed") & in_fold(2, 0)).join(
        labels, "doc_id"
    )
    assert min(accuracy_by_label(held_out, "kept").values()) > 0.98


def test_label_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = make_df(spark, [(n, "text") for n in range(50)])
    labels = [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1), (4, 0)]
    cleaned = with_sampled_labels(
        docs, make_df(spark, labels, "doc_id label"), 10
    ).dropna()
    assert {n: row["label"] for n, row in collect_by_id(cleaned).items()} == {
        1: 0.5,
        4: 0,
    }
    sampled = with_sampled_labels(docs, docs.withColumn("label", F.lit(1)), 10)
    assert (sampled.count(), sampled.dropna().count()) == (50, 10)


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_estimates_prior_and_detects_junk_without_negative_labels(
    spark, rng, good_share
):
    trusted = make_df(spark, enumerate(make_mixed_texts(rng, 600, 1)))
    model = QualityClassifier.fit(
        trusted, make_df(spark, enumerate(make_mixed_texts(rng, 1500, good_share)))
    )
    assert good_share - 0.08 < model.prior < good_share + 0.01
    scored = model.score(make_df(spark, enumerate(make_mixed_texts(rng, 400, 0.5))))
    labelled = scored.withColumn("label", F.expr("int(doc_id < 200)"))
    accuracy = accuracy_by_label(labelled, "predicted")
    assert min(accuracy.values()) > 0.95


def test_prior_accounts_for_unsampled_documents(spark, rng):
    """Half of the sample is prose, but every unsampled document is junk."""
    pool = make_df(spark, enumerate(make_mixed_texts(rng, 3000, 0.5)))
    docs = pool.where(is_sampled(pool, 600) | (F.col("doc_id") >= 1500))
    trusted = make_df(spark, enumerate(make_mixed_texts(rng, 600, 1)))
    model = QualityClassifier.fit(trusted, docs, sample_rows=docs.count() // 5)
    good_share = docs.where("doc_id < 1500").count() / docs.count()
    assert good_share - 0.08 < model.prior < good_share + 0.01


def test_negative_class_risk_stays_non_negative():
    """With more features than rows, the unbiased risk alone would reject every unlabelled row."""
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 40, 200))
    weights = minimise_risk(positive, unlabelled, prior=0.6)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.6 * sigmoid(positive @ weights).mean()
        > -0.05
    )


def test_predicts_held_out_quality_labels(spark, large_dir):
    scored = quality_scores(spark, large_dir).where("held_out")
    labelled = scored.join(read_labels(spark, large_dir, "quality"), "doc_id")
    assert min(accuracy_by_label(labelled, "predicted").values()) > 0.97
