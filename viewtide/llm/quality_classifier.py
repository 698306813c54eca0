"""Quality classifier trained without negative examples, using positive-unlabelled (PU) learning.

Web text is a mixture of positive (high-quality) and negative examples, with positive fraction
``prior``. The risk on the negatives can therefore be written as the risk on the mixture minus
``prior`` times the risk on trusted positives. This estimate is unbiased, but overfitting can push
it below zero, which is impossible for a true risk. Training therefore uses the non-negative risk
estimator (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The class prior comes from best-bin estimation (Garg et al., 2021): nearly all top-ranked texts are
positive, so the ratio of the unlabelled to the trusted fraction in the top bin approximates it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm import statistics
from viewtide.llm.frames import Columns, annotate, map_slices
from viewtide.llm.training import (
    SAMPLE_ROWS,
    collect_sample,
    minimize_adam,
    is_sampled,
    sigmoid,
)

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# Lower bound on the scale, for features with a near-zero standard deviation in the trusted texts.
_MIN_FEATURE_SCALE = 0.02
_BIN_RISK = 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model over each statistic's deviation above and below its median in trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "QualityClassifier":
        """Train on at most ``sample_rows`` rows of each corpus; both need ``doc_id`` and ``text``.

        ``prior`` is the fraction of positives in ``unlabelled``. If omitted, it is estimated from all
        unlabelled rows. If either corpus is empty, the returned model scores every text 0.5.
        """
        x_pos, pos_folds = _sample_features(trusted, sample_rows)
        x_unl, unl_folds = _sample_features(unlabelled, sample_rows)
        if not len(x_pos) or not len(x_unl):
            n_features = len(statistics.FEATURES)
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                np.zeros(2 * n_features + 1),
                prior or 0.5,
            )
        center = np.median(x_pos, axis=0)
        scale = np.maximum(x_pos.std(axis=0), _MIN_FEATURE_SCALE)
        x_pos, x_unl = (
            _deviation_features(features, center, scale) for features in (x_pos, x_unl)
        )
        if prior is None:
            # Score each fold with a model trained on the other, so overfitting is not mistaken for separation.
            train_splits = (
                (x_pos[pos_folds != fold], x_unl[unl_folds != fold]) for fold in (0, 1)
            )
            fold_weights = np.stack(
                [_fit_logistic_regression(*split) for split in train_splits]
            )
            bin_edges, pos_counts = np.unique(
                _ranking_scores(x_pos, pos_folds, fold_weights), return_counts=True
            )
            unl_counts = _rank_histogram(
                unlabelled, center, scale, fold_weights, bin_edges
            )
            prior = estimate_prior(np.append(0, pos_counts), unl_counts)
        return cls(center, scale, minimise_risk(x_pos, x_unl, prior), prior)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 for low quality to 1 for high) and ``predicted`` (1 if ``score >= 0.5``).

        Only the ``text`` column is used. Null and empty texts are scored with all statistics set to 0.
        """

        def score_batch(texts: pa.Array) -> Columns:
            features = statistics.features(statistics.count(texts))
            deviations = _deviation_features(features, self.centre, self.spread)
            score = sigmoid((deviations * self.weights).sum(axis=1))
            return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

        return annotate(docs, score_batch, "score double, predicted int")


def estimate_prior(pos_counts: np.ndarray, unl_counts: np.ndarray) -> float:
    """Return a conservative estimate of the fraction of positives in the unlabelled data.

    The inputs are histograms of the positive and unlabelled scores over the same ascending bins.

    Overestimating the prior causes some negatives to be accepted, whereas a slight underestimate
    is harmless, so two standard errors are subtracted.
    """
    pos_tail, unl_tail = (
        np.cumsum(counts[::-1])[::-1][pos_counts > 0] / counts.sum()
        for counts in (pos_counts, unl_counts)
    )
    slack = sum(
        np.sqrt(np.log(4 / _BIN_RISK) / (2 * counts.sum()))
        for counts in (pos_counts, unl_counts)
    )
    best_bin = np.argmin((unl_tail + slack) / pos_tail)
    prior = min(unl_tail[best_bin] / pos_tail[best_bin], 1.0)
    std_error = np.sqrt(
        prior * (1 - prior) * (1 / pos_counts.sum() + 1 / unl_counts.sum())
    )
    return float(np.clip(prior - 2 * std_error, 0.01, 0.99))


def minimise_risk(x_pos: np.ndarray, x_unl: np.ndarray, prior: float) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk under the sigmoid loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        (pos_mean, pos_grad), (unl_mean, unl_grad) = (
            _mean_score(features, weights) for features in (x_pos, x_unl)
        )
        neg_risk = unl_mean - prior * pos_mean
        neg_grad = unl_grad - prior * pos_grad
        grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        return grad + _WEIGHT_DECAY * weights

    # The sigmoid loss saturates far from the decision boundary, so warm-start from a convex solution.
    return minimize_adam(
        gradient,
        _fit_logistic_regression(x_pos, x_unl),
        _NUM_ITERATIONS,
        _LEARNING_RATE,
    )


def _mean_score(features: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _fit_logistic_regression(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled rows, with balanced class weights."""
    if not len(x_pos) or not len(x_unl):
        return np.zeros(x_pos.shape[1])

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_term = sigmoid(-x_pos @ weights) @ x_pos / len(x_pos)
        return (
            sigmoid(x_unl @ weights) @ x_unl / len(x_unl)
            - pos_term
            + _WEIGHT_DECAY * weights
        )

    return minimize_adam(
        gradient, np.zeros(x_pos.shape[1]), _NUM_ITERATIONS, _LEARNING_RATE
    )


def _fold_column() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(2)).alias("half")


def _ranking_scores(
    features: np.ndarray, folds: np.ndarray, fold_weights: np.ndarray
) -> np.ndarray:
    """Return each row's out-of-fold score, rounded so that identical rows tie on every machine."""
    return (features * fold_weights[folds]).sum(axis=1).round(9)


def _rank_histogram(
    docs: DataFrame,
    center: np.ndarray,
    scale: np.ndarray,
    fold_weights: np.ndarray,
    bin_edges: np.ndarray,
) -> np.ndarray:
    """Return a histogram of all texts' ranking scores. Bin 0 counts scores below the first edge."""

    def count_bins(batch: pa.RecordBatch) -> Columns:
        features = _deviation_features(
            statistics.features(statistics.count(batch["text"])), center, scale
        )
        scores = _ranking_scores(features, batch["half"].to_numpy(), fold_weights)
        bins, counts = np.unique(
            np.searchsorted(bin_edges, scores, "right"), return_counts=True
        )
        return {"bin": bins, "n": counts}

    partial_counts_df = map_slices(
        docs.select("text", _fold_column()), count_bins, "bin long, n long"
    )
    totals = partial_counts_df.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bin"].to_numpy(), totals["n"].to_numpy(), len(bin_edges) + 1
    )


def _sample_features(docs: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and fold assignments of at most ``limit`` sampled texts."""
    sample_df = docs.select("doc_id", "text", _fold_column()).where(
        is_sampled(docs, limit)
    )
    counts = collect_sample(statistics.with_statistics(sample_df).drop("text"), limit)
    return statistics.features(counts), counts["half"].to_numpy()


def _deviation_features(
    features: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    deviation = np.arcsinh((features - center) / scale)
    above = np.maximum(deviation - 1, 0)
    below = np.maximum(-deviation - 1, 0)
    return np.column_stack([above, below, np.ones(len(features))])
