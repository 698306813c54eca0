"""Test weak supervision on synthetic ground truth and held-out labels. Insults are test data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_df,
    prose,
    insert_at_random,
)
from viewtide.llm.copies import with_sketches, with_duplicate_weights
from viewtide.llm.label_model import LabelModel
from viewtide.llm.queries import read, toxicity_scores
from viewtide.llm.toxicity import ToxicityClassifier
from viewtide.llm.voters import STRONG, WEAK, LabelingFunctions

KNOWN_INSULTS = ["idiot", "Morons!", "“scum”", "worthless", "LOSER", "trash"]
NEW_INSULTS = [f"xqarg{suffix}" for suffix in ("le", "ish", "oid", "ling", "er", "on")]


def make_corpus(rng, count, insults):
    """Generate a corpus in which every eighth text is toxic."""
    texts = [prose(rng, rng.randint(10, 250)) for _ in range(count)]
    return [
        insert_at_random(rng, text, insults) if n % 8 == 0 else text
        for n, text in enumerate(texts)
    ]


def score_texts(spark, model, texts):
    rows = collect_by_id(model.score(make_df(spark, enumerate(texts))))
    return [rows[n]["score"] for n in sorted(rows)]


def flagged_ids(spark, model, texts):
    return {
        n for n, score in enumerate(score_texts(spark, model, texts)) if score >= 0.5
    }


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.15
    toxic_rates = [0.8, 0.7, 0.7, 0.6, 0.6, 0.5]
    clean_rates = [0.01, 0.02, 0.01, 0.02, 0.01, 0.2]
    fired = rng.random((len(is_toxic), 6)) < np.where(
        is_toxic[:, None], toxic_rates, clean_rates
    )
    fired = np.column_stack([fired, fired[:, 5], fired[:, 5]])
    votes, counts = np.unique(fired.astype(np.uint8) * WEAK, axis=0, return_counts=True)
    votes[:, :5] *= STRONG

    model = LabelModel.fit(votes, counts, np.full(len(votes), np.nan))
    assert model.prior == pytest.approx(0.15, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[mask].mean() for mask in fired.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.4 and model.correlations[0, 1] < 0.01
    p_correlated, p_independent = model.posterior(
        np.array([[0] * 5 + [1] * 3, [2, 2] + [0] * 6])
    )
    assert p_correlated < 0.1 and p_independent > 0.8


def test_labeling_functions_cast_expected_votes():
    labeling_functions = LabelingFunctions()
    texts = [
        "Idiotic. IDIOTS!",
        "an idiom",
        "one idiot",
        "You're such a f**l, shut up",
        None,
    ]
    actual = [
        {name: vote for name, vote in zip(labeling_functions.names(), votes) if vote}
        for votes in labeling_functions.vote(pa.array(texts))
    ]
    pattern_votes = {"name_calling": WEAK, "dismissal": WEAK, "masked_word": WEAK}
    assert actual == [{"stupidity": STRONG}, {}, {"stupidity": WEAK}, pattern_votes, {}]


def test_learns_out_of_lexicon_words_without_labels(spark, rng):
    texts = make_corpus(rng, 1200, KNOWN_INSULTS + NEW_INSULTS[:3])
    model = ToxicityClassifier.fit(make_df(spark, enumerate(texts)))
    flagged = flagged_ids(spark, model, make_corpus(rng, 200, KNOWN_INSULTS))
    assert flagged <= set(range(0, 200, 8)) and len(flagged) >= 22
    clean_text = prose(rng, 60)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, insert_at_random(rng, clean_text, NEW_INSULTS[3:])]
    )
    assert toxic_score > 5 * clean_score


def test_learns_new_language_from_labels_without_overfitting_to_duplicates(spark, rng):
    texts = make_corpus(rng, 800, NEW_INSULTS[:4])
    near_duplicates = [apply_random_edits(rng, texts[0], 1) for _ in range(400)]
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(1200) if n % 3]
    docs = make_df(spark, enumerate(texts + near_duplicates))
    model = ToxicityClassifier.fit(docs, make_df(spark, labels, "doc_id label"))

    clean_text = " ".join(
        word for word in texts[0].split(" ") if word not in NEW_INSULTS
    )
    eval_texts = [*make_corpus(rng, 200, NEW_INSULTS), None, "", clean_text]
    assert flagged_ids(spark, model, eval_texts) == set(range(0, 200, 8))


@pytest.mark.parametrize("edits", [0, 1])
def test_learns_new_language_despite_many_duplicate_clusters(spark, rng, edits):
    texts = make_corpus(rng, 800, NEW_INSULTS[:4])
    clean_texts = [prose(rng, 250) for _ in range(12)]
    toxic_texts = [insert_at_random(rng, text, KNOWN_INSULTS) for text in clean_texts]
    texts += [
        apply_random_edits(rng, text, edits) for text in toxic_texts for _ in range(100)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(len(texts)) if n % 3]
    docs = make_df(spark, enumerate(texts))
    model = ToxicityClassifier.fit(docs, make_df(spark, labels, "doc_id label"))

    eval_texts = [*make_corpus(rng, 200, NEW_INSULTS), *toxic_texts, *clean_texts]
    assert flagged_ids(spark, model, eval_texts) == {
        *range(0, 200, 8),
        *range(200, 212),
    }


def test_mines_and_weights_all_predictive_terms_without_a_cap(spark):
    insults = [chr(0x4E00 + n) for n in range(2100)]
    toxic = [f"{n % 190} {insults[n // 5]}" for n in range(5 * len(insults))]
    texts = toxic + [
        f"{first} {second}" for first in range(190) for second in range(190)
    ]
    labels = make_df(
        spark, ((n, int(n < len(toxic))) for n in range(len(texts))), "doc_id label"
    )
    model = ToxicityClassifier.fit(make_df(spark, enumerate(texts)), labels)
    assert set(insults) <= set(model.voters.terms())
    assert set(insults) <= {
        term for term, weight in zip(model.terms, model.weights) if weight
    }


def test_weights_sum_to_one_per_duplicate_cluster(spark, rng):
    text = prose(rng, 200)
    texts = [
        text,
        text,
        apply_random_edits(rng, text, 1),
        apply_random_edits(rng, text, 2),
        None,
        "",
        "a",
        "a b",
        "b a",
    ]
    rows = collect_by_id(
        with_duplicate_weights(with_sketches(make_df(spark, enumerate(texts))))
    )
    assert [rows[n]["weight"] for n in sorted(rows)] == [0.25] * 4 + [0.5] * 2 + [1] * 3
    assert with_duplicate_weights(with_sketches(make_df(spark, []))).isEmpty()


def test_drop_toxic_keeps_all_rows_of_clean_corpus(spark, rng):
    docs = make_df(
        spark, [(n, prose(rng, 50).upper() + "!!!" * (n % 4 == 0)) for n in range(200)]
    )
    assert ToxicityClassifier.fit(docs).drop_toxic(docs).count() == 200


def test_predicts_held_out_labels(spark, large_dir):
    """Recall is measured on prose only: some junk texts are labelled toxic but contain no abuse."""
    scored = toxicity_scores(spark, large_dir).where("held_out")
    rows = scored.join(read(spark, large_dir, "labels"), "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.predicted]) > 0.97
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
