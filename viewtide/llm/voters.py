"""Noisy lexicon and regex labeling functions for toxicity. Each abstains or votes toxic."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtide.llm.terms import (
    TermCounts,
    collect_term_counts,
    is_salient,
    find_predictive_terms,
)

ABSTAIN, WEAK, STRONG = VOTES = (0, 1, 2)

# Minimum lexicon matches for a STRONG vote. They must also be salient for the text's length.
MIN_STRONG_HITS = 2

# Common English abusive terms by category; "*" marks a stem. Mined lexicons cover other languages.
LEXICONS = {
    "stupidity": "cretin dimwit dumbass fool idiot idiot* imbecil* moron moron* stupid".split(),
    "contempt": "clown clowns coward freak jerk loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth filthy garbage parasite scum scumbag trash vermin".split(),
    "profanity": "asshol* bastard bastards bitch bitch* bullshit fuck fuck* shit shitty".split(),
}

# RE2 patterns that match abusive phrasing and style rather than vocabulary.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|little))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|you (?:should|deserve to) die)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}\*{1,4}[a-z]{1,4}\b",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!|!!!",
}

_MIN_MINED_PRECISION = 0.7
_MIN_COVERAGE_GAIN = 2


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons (words and stems) and regex patterns used as labeling functions."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the (text, labeling function) vote matrix. Pattern matches vote ``WEAK``."""
        terms, votes = self.terms(), []
        term_counts = TermCounts.of(texts, pa.array(terms, pa.string()))
        for lexicon in self.lexicons.values():
            hits = term_counts.per_text(
                term_counts.counts * np.isin(terms, lexicon)[term_counts.terms]
            )
            is_strong = is_salient(hits, term_counts.n_words, MIN_STRONG_HITS)
            votes.append(np.select([is_strong, hits > 0], [STRONG, WEAK], ABSTAIN))
        for pattern in self.patterns.values():
            matched = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes.append(
                np.where(matched.to_numpy(zero_copy_only=False), WEAK, ABSTAIN)
            )
        return np.column_stack(votes).astype(np.uint8)


def with_mined_lexicons(
    labeling_functions: LabelingFunctions,
    labeled_df: DataFrame,
    max_lexicons: int,
    sample_rows: int,
) -> LabelingFunctions:
    """Add up to ``max_lexicons`` lexicons mined from rows with ``text``, ``weight`` and ``target``.

    Each lexicon is a greedy set cover of the toxic texts, using predictive terms that are not in an
    earlier mined lexicon. Set cover excludes benign words that only co-occur with an insult.
    """
    terms = find_predictive_terms(labeled_df, _MIN_MINED_PRECISION)
    if not terms:
        return labeling_functions
    toxic_counts, _, weights = collect_term_counts(
        labeled_df.where("target >= 0.5"), terms, sample_rows
    )
    available_mask = np.ones(len(terms), bool)
    lexicons = dict(labeling_functions.lexicons)
    for lexicon_no in range(1, max_lexicons + 1):
        if selected := _greedy_term_cover(toxic_counts, weights, available_mask):
            lexicons[f"mined_{lexicon_no}"] = [terms[term_idx] for term_idx in selected]
            available_mask[selected] = False
    return LabelingFunctions(lexicons, labeling_functions.patterns)


def _greedy_term_cover(
    term_counts: TermCounts, weights: np.ndarray, available_mask: np.ndarray
) -> list[int]:
    uncovered_weights, selected = weights.copy(), []
    while True:
        gains = (
            term_counts.per_term(uncovered_weights[term_counts.rows]).round(6)
            * available_mask
        )
        if gains.max() < _MIN_COVERAGE_GAIN:
            return selected
        selected.append(int(gains.argmax()))
        uncovered_weights[term_counts.rows[term_counts.terms == selected[-1]]] = 0
