"""A generative label model that estimates the probability of a latent label from noisy votes.

Each voter's vote depends on the true label and on the vote of at most one other voter. These
dependencies form a forest that captures the strongest correlations (Chow and Liu, 1968), so
redundant voters are not double-counted. The forest and the conditional probability tables are
fitted by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

from viewtide.llm.training import sigmoid
from viewtide.llm.voters import ABSTAIN, VOTES

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6
# Two voters are dependent if one explains this fraction of the other's entropy. Fitting starts with
# near-duplicate voters only; otherwise agreement due to the label could be mistaken for dependence.
_MIN_CORRELATIONS = (0.8, 0.2)
# Noisy-OR initialisation: the probability that each vote type implies label 1.
_INITIAL_ESTIMATE = np.array([0.0, 0.1, 0.6])
# Pseudo-counts of votes under labels 0 and 1. They smooth the tables and break label symmetry.
_PSEUDO_COUNTS = np.array([[1.0, 0.1, 0.01], [0.4, 0.3, 0.3]])


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of votes conditioned on a binary label.

    ``tables[voter, label, parent_vote, vote]`` is the conditional probability of that vote. A root
    voter is its own parent. ``accuracies`` is each voter's probability of being correct when it
    does not abstain, and ``correlations`` is the pairwise mutual information given the label.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of ``votes``, where ``counts`` is the number of texts per row.

        ``labels`` is NaN where unknown and may be entirely NaN. Known labels stay fixed and carry
        at least as much total weight as the unlabelled texts, so a large corpus cannot dominate them.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(np.float64)
        if is_labelled.any():
            weights[~is_labelled] *= min(
                1, weights[is_labelled].sum() / max(weights[~is_labelled].sum(), 1)
            )
        probs = np.where(
            is_labelled, labels, 1 - np.prod(1 - _INITIAL_ESTIMATE[votes], axis=1)
        )
        for min_correlation in _MIN_CORRELATIONS:
            for _ in range(_MAX_ITERATIONS):
                expected_counts = weights * np.stack([1 - probs, probs])
                model = cls._most_likely(votes, expected_counts, min_correlation)
                probs, prev_probs = (
                    np.where(is_labelled, labels, model.posterior(votes)),
                    probs,
                )
                if weights @ np.abs(probs - prev_probs) <= _TOLERANCE * weights.sum():
                    break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        vote_log_ratios = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + vote_log_ratios.sum(axis=1)
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, expected_counts: np.ndarray, min_correlation: float
    ) -> "LabelModel":
        """Run the M-step, given ``expected_counts[label, row]`` texts per label and row of votes."""
        n_voters, n_votes = votes.shape[1], len(VOTES)
        one_hot = np.eye(n_votes)[votes].reshape(len(votes), n_voters * n_votes)
        cooccurrences = np.stack(
            [(one_hot.T * label_counts) @ one_hot for label_counts in expected_counts]
        )
        # Axes: joint_counts[voter_i, voter_j, label, vote_i, vote_j]
        joint_counts = cooccurrences.reshape(2, *(n_voters, n_votes) * 2).transpose(
            1, 3, 0, 2, 4
        )
        correlations = _mutual_information(joint_counts)
        voters = np.arange(n_voters)
        entropies = correlations.diagonal()
        is_dependent = correlations > min_correlation * np.minimum.outer(
            entropies, entropies
        )
        parents = _maximum_spanning_tree(correlations * is_dependent)
        parents = np.where(is_dependent[voters, parents], parents, voters)

        tables = joint_counts[parents, voters]
        marginal_counts = tables.sum(axis=2) + _PSEUDO_COUNTS
        tables[parents == voters] = marginal_counts[parents == voters, :, None]
        tables += (marginal_counts / marginal_counts.sum(axis=2, keepdims=True))[
            :, :, None
        ]
        non_abstain_counts = np.delete(marginal_counts, ABSTAIN, axis=2).sum(axis=2)
        return cls(
            prior=(expected_counts[1].sum() + 0.5) / (expected_counts.sum() + 2),
            parents=parents,
            tables=tables / tables.sum(axis=3, keepdims=True),
            accuracies=non_abstain_counts[:, 1] / non_abstain_counts.sum(axis=1),
            correlations=correlations,
        )


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    joint_counts = joint_counts + 1e-12
    marginal_i = joint_counts.sum(axis=4, keepdims=True)
    marginal_j = joint_counts.sum(axis=3, keepdims=True)
    independent_counts = (
        marginal_i * marginal_j / joint_counts.sum(axis=(3, 4), keepdims=True)
    )
    information = (joint_counts * np.log(joint_counts / independent_counts)).sum(
        axis=(2, 3, 4)
    )
    return information / joint_counts.sum(axis=(2, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.intp)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
