"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, each identified by the preceding bits. Every
decision has a tree whose nodes are the contexts of 0, 1, ... ``depth`` preceding bytes. A node holds
the Krichevsky-Trofimov (KT) estimate of the bits observed there and averages it with the product of
its children. The next bit is predicted by mixing the estimates at all depths with the implied weights.

The model consists of the count of every (context, byte) in the training texts and does not adapt
during scoring. Subtrees below two bytes of context are computed independently in Spark tasks.
Only the *top tree* above them, at most 257 * 255 nodes, is shared by all tasks.

A text is encoded as its words, with A to Z lowercased, joined by spaces and ended by a line feed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from viewtide.llm.blocks import BLOCK_BYTES, compute_block_count
from viewtide.llm.frames import Columns
from viewtide.llm.ragged import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    segment_sums,
)
from viewtide.llm.scoring import Scorer, count_keys
from viewtide.llm.texts import read_little_endian, to_utf8_bytes

DEPTH = 4

_SUBTREE_DEPTH = 2
_BYTES_PER_GRAM = 32
_TOP_TREE_SCHEMA = "node long, zeros double, ones double, below double"


class _Nodes(NamedTuple):
    """Per-node bit counts and the sum of the children's weighted log probabilities."""

    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None

    def chance_of_one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted log probability and the mixture weight of the node's KT estimate."""
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        if self.below is None:
            return log_kt, np.ones_like(log_kt)
        log_sum = np.logaddexp(log_kt, self.below)
        return log_sum - math.log(2), np.exp(log_kt - log_sum)


class _TopTree(NamedTuple):
    """Coefficients indexed by 256 * decision + last byte: P(1) = ``base + rest`` * subtree P(1)."""

    base: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A trained model, which can be restored from stored ``counts`` (``key``, ``n``) and its depth."""

    counts: DataFrame
    depth: int = DEPTH

    @classmethod
    def fit(cls, training_df: DataFrame, depth: int = DEPTH) -> "ContextTree":
        """Count n-grams over the full texts. With no training data, every byte costs eight bits.

        The alphabet size limits the largest subtree in a task to 256 ** (depth - 1) entries.
        """
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError("The depth must be from 2 to 6 bytes.")
        return cls(count_keys(training_df, partial(_encode_ngrams, depth=depth)), depth)

    def scorer(self) -> Scorer:
        """Return a scorer that adds ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

        A null or empty text is encoded as a single byte, the end-of-text marker.
        """
        depth, counts = self.depth, self.counts
        num_groups = compute_block_count(
            counts, counts.count() * _BYTES_PER_GRAM, BLOCK_BYTES
        )

        def group_by_subtree(ngrams: DataFrame) -> GroupedData:
            last_two_bytes = F.shiftright(
                "key", 8 * (depth - _SUBTREE_DEPTH)
            ).bitwiseAND(0xFFFF)
            return ngrams.withColumn(
                "group", F.pmod(F.hash(last_two_bytes), num_groups)
            ).groupBy("group")

        partials = group_by_subtree(counts).applyInArrow(
            lambda table: _top_tree_contributions(table, depth), _TOP_TREE_SCHEMA
        )
        totals = (F.sum(name).alias(name) for name in _Nodes._fields)
        top_tree = _build_top_tree(partials.groupBy("node").agg(*totals).toArrow())

        def with_log_probabilities(keys: DataFrame) -> DataFrame:
            return (
                group_by_subtree(keys)
                .cogroup(group_by_subtree(counts))
                .applyInArrow(
                    lambda queries, train_counts: _log_probabilities(
                        queries, train_counts, top_tree, depth
                    ),
                    "shard int, key long, value double",
                )
            )

        schema = "score double, n_bytes long, bits_per_byte double"
        return Scorer(
            partial(_encode_ngrams, depth=depth),
            with_log_probabilities,
            _summarise,
            schema,
        )


def _summarise(log_probabilities: np.ndarray, bounds: np.ndarray) -> Columns:
    score = segment_sums(log_probabilities, bounds)
    n_bytes = np.diff(bounds)
    return {
        "score": score,
        "n_bytes": n_bytes,
        "bits_per_byte": -score / math.log10(2) / n_bytes,
    }


def _encode_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its context into one integer, with the newest byte most significant."""
    encoded = [b" ".join(text.lower().split()) + b"\n" for text in to_utf8_bytes(texts)]
    sizes = np.array([len(text) for text in encoded])
    data = (b"\n" * depth).join([b"", *encoded])
    starts = concat_ranges(lengths_to_offsets(sizes + depth)[:-1], sizes)
    return read_little_endian(data, starts, depth + 1).view(
        np.int64
    ), lengths_to_offsets(sizes)


class _DecisionLevel(NamedTuple):
    """One of the eight binary decisions for a set of n-grams, computed up to the subtree roots."""

    bit: np.ndarray
    chance_of_one: np.ndarray
    crown_node: np.ndarray
    crown_nodes: np.ndarray
    shares: _Nodes


def _weight_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[_DecisionLevel]:
    """Weight complete subtrees bottom-up. N-grams with a count of 0 are only predicted."""
    context = ngrams & (1 << 8 * depth) - 1
    marked_byte = ngrams >> 8 * depth | 0x100
    for position in range(8):
        bit = marked_byte >> 7 - position & 1
        leaves = marked_byte >> 8 - position << 8 * depth | context
        node_ids, node_idx = np.unique(leaves, return_inverse=True)
        ones = np.bincount(node_idx, counts * bit)
        nodes = _Nodes(np.bincount(node_idx, counts) - ones, ones, None)
        prob = np.zeros(len(ngrams))
        for _ in range(depth - _SUBTREE_DEPTH + 1):
            log_weighted, kt_weight = nodes.weigh()
            prob += kt_weight[node_idx] * (nodes.chance_of_one()[node_idx] - prob)
            # Dropping the oldest byte from a node's ID gives its parent's ID.
            is_first_child = is_run_start(node_ids >> 8)
            parent = np.cumsum(is_first_child) - 1
            nodes = _Nodes(
                *(
                    np.bincount(parent, x)
                    for x in (nodes.zeros, nodes.ones, log_weighted)
                )
            )
            node_ids = node_ids[is_first_child] >> 8
            node_idx = parent[node_idx]
        yield _DecisionLevel(bit, prob, node_ids[node_idx], node_ids, nodes)


def _top_tree_contributions(train_counts: pa.Table, depth: int) -> pa.Table:
    """Return the partial sums that these subtrees contribute to their parents in the top tree."""
    levels = _weight_subtrees(
        train_counts["key"].to_numpy(), train_counts["n"].to_numpy(), depth
    )
    return pa.concat_tables(
        pa.table({"node": level.crown_nodes, **level.shares._asdict()})
        for level in levels
    )


def _build_top_tree(totals: pa.Table) -> _TopTree:
    def to_dense(name: str) -> np.ndarray:
        values = np.zeros(256 * 256)
        values[totals["node"].to_numpy()] = totals[name].to_numpy()
        return values

    children = _Nodes(*map(to_dense, _Nodes._fields))
    log_weighted, child_weight = children.weigh()
    per_decision = (
        x.reshape(256, 256).sum(1)
        for x in (children.zeros, children.ones, log_weighted)
    )
    roots = _Nodes(*(np.repeat(total, 256) for total in per_decision))
    _, root_weight = roots.weigh()
    base = root_weight * roots.chance_of_one()
    base += (1 - root_weight) * child_weight * children.chance_of_one()
    return _TopTree(base, (1 - root_weight) * (1 - child_weight))


def _log_probabilities(
    queries: pa.Table, train_counts: pa.Table, top_tree: _TopTree, depth: int
) -> pa.Table:
    keys = queries["key"].to_numpy()
    train_keys = train_counts["key"].to_numpy()
    codes, ngrams = pd.factorize(np.concatenate([train_keys, keys]))
    counts = np.zeros(len(ngrams))
    counts[: len(train_keys)] = train_counts["n"].to_numpy()
    log_probs = np.zeros(len(ngrams))
    for level in _weight_subtrees(ngrams, counts, depth):
        prob = (
            top_tree.base[level.crown_node]
            + top_tree.rest[level.crown_node] * level.chance_of_one
        )
        log_probs += np.log10(np.where(level.bit, prob, 1 - prob))
    return pa.table(
        {
            "shard": queries["shard"],
            "key": keys,
            "value": log_probs[codes[len(train_keys) :]],
        }
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[codes]
