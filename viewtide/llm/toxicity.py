"""A toxicity classifier trained by weak supervision (Ratner et al., 2016).

1. Labeling functions (lexicons and patterns) vote on every text. If labeled texts are available,
   additional lexicons are mined from them.
2. A label model estimates the accuracies and correlations of the labeling functions from all votes.
3. A linear classifier is trained on the label model's posteriors. It does its own feature
   selection, so it also learns terms that co-occur with those in the labeling functions.

In each step, duplicates share the weight of one text so that heavily duplicated texts do not
dominate training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.blocks import pack, unpack
from viewtide.llm.copies import with_sketches, with_duplicate_weights
from viewtide.llm.frames import Columns, annotate, map_slices, settle
from viewtide.llm.label_model import LabelModel
from viewtide.llm.terms import TermCounts, collect_term_counts, find_predictive_terms
from viewtide.llm.training import (
    SAMPLE_ROWS,
    minimize_adam,
    is_sampled,
    sigmoid,
    with_sampled_labels,
)
from viewtide.llm.voters import LabelingFunctions, with_mined_lexicons
from viewtide.session import discarding_work_tables

NUM_MINED_LEXICONS = 3

_MIN_FEATURE_PRECISION = 0.5
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.1
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on ``terms``, plus its labeling functions and label model."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: LabelingFunctions = LabelingFunctions(),
        num_mined_lexicons: int = NUM_MINED_LEXICONS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "ToxicityClassifier":
        """Train on a corpus and, optionally, on ``labels`` (``doc_id``, ``label``: 1 for toxic).

        The label model is fitted on the votes for all texts. Lexicons are mined from at most
        ``sample_rows`` labeled texts, and the classifier is fitted on at most ``sample_rows``
        texts, labeled or not.
        """
        if labels is None:
            labels = docs.select("doc_id", F.lit(0).alias("label")).limit(0)
        corpus_df = with_sampled_labels(docs, labels, sample_rows)
        with discarding_work_tables():
            in_sample = is_sampled(docs, sample_rows)
            sample_df = settle(
                with_sketches(corpus_df.where(F.col("label").isNotNull() | in_sample))
            )
            labeled_df = sample_df.dropna(subset="label").withColumnRenamed(
                "label", "target"
            )
            weighted_df = with_duplicate_weights(labeled_df)
            labeling_functions = with_mined_lexicons(
                labeling_functions, weighted_df, num_mined_lexicons, sample_rows
            )
            label_model = _fit_label_model(corpus_df, labeling_functions)

            training_df = settle(
                _with_posteriors(
                    with_duplicate_weights(sample_df), labeling_functions, label_model
                )
            )
            terms = find_predictive_terms(training_df, _MIN_FEATURE_PRECISION)
            terms = sorted({*terms, *labeling_functions.terms()})
            weights = _fit_logistic(
                *collect_term_counts(training_df, terms, sample_rows)
            )
        return cls(terms, weights[:-1], weights[-1], labeling_functions, label_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability that the full text is toxic) and ``predicted`` (1 if >= 0.5).

        Only the ``text`` column is used. Null and empty texts get the lowest possible score.
        """
        vocabulary = pa.array(self.terms, pa.string())
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> Columns:
            term_counts = TermCounts.of(texts, vocabulary)
            score = sigmoid(
                bias
                + term_counts.per_text(
                    _normalize_term_counts(term_counts) * weights[term_counts.terms]
                )
            )
            return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

        return annotate(docs, score_batch, "score double, predicted int")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows predicted to be toxic, leaving the columns unchanged."""
        wrapped_df = docs.select(F.struct("*").alias("row"), "text")
        return self.score(wrapped_df).where("predicted = 0").select("row.*")


def _fit_label_model(
    corpus_df: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    """Fit the label model on aggregated votes.

    Only distinct vote patterns are collected, so the number of labeling functions bounds the
    amount of data sent to the driver.
    """
    num_functions = len(labeling_functions.names())

    def compute_votes(texts: pa.Array) -> Columns:
        return {
            "votes": pack(
                labeling_functions.vote(texts).ravel(),
                num_functions * np.arange(len(texts) + 1),
            )
        }

    votes_df = with_sketches(annotate(corpus_df, compute_votes, "votes binary")).select(
        "votes", "label", "sketch"
    )
    grouped_votes = with_duplicate_weights(settle(votes_df), "label").groupBy(
        "votes", "label"
    )
    vote_counts = grouped_votes.agg(
        F.round(F.sum("weight"), 6).alias("count")
    ).toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = unpack(vote_counts["votes"], np.uint8)[0].reshape(-1, num_functions)
    return LabelModel.fit(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )


def _with_posteriors(
    sample_df: DataFrame, labeling_functions: LabelingFunctions, model: LabelModel
) -> DataFrame:
    def compute_targets(batch: pa.RecordBatch) -> Columns:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        posterior = model.posterior(labeling_functions.vote(batch["text"]))
        targets = np.where(np.isnan(labels), posterior, labels)
        return {"text": batch["text"], "target": targets, "weight": batch["weight"]}

    schema = "text string, target double, weight double"
    return map_slices(
        sample_df.select("text", "label", "weight"), compute_targets, schema
    )


def _normalize_term_counts(term_counts: TermCounts) -> np.ndarray:
    """Scale term counts to a 100-word text, capping them so that no repeated term dominates."""
    n_words = term_counts.n_words[term_counts.rows]
    return np.minimum(term_counts.counts, 3 + n_words / 100) / np.sqrt(
        0.5 + n_words / 200
    )


def _fit_logistic(
    term_counts: TermCounts, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return the term weights followed by the bias.

    Term weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    feature_values = _normalize_term_counts(term_counts)

    def gradient(weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(
            weights[-1]
            + term_counts.per_text(feature_values * weights[term_counts.terms])
        )
        errors = sample_weights * (scores - targets)
        term_gradients = (
            term_counts.per_term(feature_values * errors[term_counts.rows])
            + _L1_PENALTY
            + _L2_PENALTY * weights[:-1]
        )
        # One non-toxic pseudo-observation without terms keeps the bias finite, and low with no data.
        return np.append(
            term_gradients,
            errors.sum() + sigmoid(weights[-1]) + _L2_PENALTY * weights[-1],
        )

    lower_bounds = np.append(np.zeros(len(term_counts.vocabulary)), -np.inf)
    return minimize_adam(
        gradient,
        np.zeros(len(lower_bounds)),
        _TRAINING_STEPS,
        _LEARNING_RATE,
        lower_bounds,
    )
