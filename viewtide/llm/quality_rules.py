"""Quality filtering with two fixed rules and boosted trees trained on document statistics."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm import statistics
from viewtide.llm.boosting import BoostingParams, Forest, fit_forest
from viewtide.llm.frames import Columns, annotate
from viewtide.llm.training import (
    SAMPLE_ROWS,
    collect_sample,
    sigmoid,
    with_sampled_labels,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Regardless of the labels, the score is non-increasing in features marked -1 and non-decreasing in
# those marked 1. This also governs predictions for values outside the range of the training sample.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
    "non_word_share": -1,
    "distinct_share": 1,
}


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
    sample_rows: int = SAMPLE_ROWS,
) -> Forest:
    """Fit boosted trees on at most ``sample_rows`` of ``labels`` (``doc_id``, ``label``: 1 for good).

    If there are no usable labels, the trees accept every text.
    """
    if unknown_features := monotone_constraints.keys() - set(statistics.FEATURES):
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    labeled_df = with_sampled_labels(docs, labels, sample_rows).dropna(subset=["label"])
    sample = collect_sample(
        statistics.with_statistics(labeled_df).drop("text"), sample_rows
    )
    feature_constraints = [
        monotone_constraints.get(name, 0) for name in statistics.FEATURES
    ]
    return fit_forest(
        statistics.features(sample),
        sample["label"].to_numpy(),
        feature_constraints,
        boosting_params,
    )


def apply_rules(
    docs: DataFrame,
    forest: Forest,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the document statistics and the ``base_failed``, ``tree_score`` and ``kept`` columns.

    A text fails the base rules if it has too few words (including null and empty texts) or too many
    words in repeated sequences. Any other text is kept if its ``tree_score`` is at least 0.5.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        counts = statistics.count(texts)
        too_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < min_words) | too_repetitive
        margins = forest.margins(statistics.features(counts))
        keep_mask = ~base_failed & (margins >= 0)
        return counts | {
            "base_failed": base_failed,
            "tree_score": sigmoid(margins),
            "kept": keep_mask,
        }

    result_schema = "base_failed boolean, tree_score double, kept boolean"
    return annotate(
        docs, evaluate_batch, f"{statistics.COUNTS_SCHEMA}, {result_schema}"
    )
