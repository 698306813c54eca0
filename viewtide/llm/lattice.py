"""Segmentation lattice decoding with forward Viterbi and backward A* search (Nagata, 1994).

The forward pass computes the best path score from the start to every node. In the backward search,
that score is exactly the most that completing a partial path can add. With this exact heuristic,
A* completes paths in score order and never explores a dead end.
"""

from bisect import insort
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from viewtide.llm.vocabulary import Vocabulary

# This byte never occurs in valid UTF-8, so no piece can span a word boundary.
_SEPARATOR = 0xFF


class Path(NamedTuple):
    """A segmentation: its score, its piece IDs and the starting byte offset of each piece."""

    score: float
    pieces: list[int]
    starts: list[int]


class Lattice:
    """The lattices of a batch of strings, with a node per byte boundary and an edge per piece.

    Each string is a sequence of ``words`` delimited by ``offsets``, and no edge crosses a word
    boundary. ``best`` is each node's Viterbi score, measured from the ``first`` node of its string.
    """

    def __init__(self, words: pa.Array, offsets: np.ndarray, vocabulary: Vocabulary):
        word_lengths = pc.binary_length(words).to_numpy()
        node_counts = segment_sums(word_lengths, offsets) + 1
        node_offsets = lengths_to_offsets(node_counts)
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1
        delimited_words = bytes([_SEPARATOR]).join(
            [*words.to_numpy(zero_copy_only=False), b""]
        )
        start, end, piece, score = _build_edges(
            np.frombuffer(delimited_words, np.uint8), vocabulary
        )
        # Within a string, the last node of a word is the first node of the next.
        byte_to_node = concat_ranges(
            lengths_to_offsets(word_lengths)[:-1] + parent_indices(offsets),
            word_lengths + 1,
        )
        start = byte_to_node[start]
        end = byte_to_node[end]

        # Each step of the forward pass relaxes the edges ending at the same depth across all strings.
        depth = concat_ranges(0, node_counts).astype(
            np.min_scalar_type(node_counts.max(initial=0))
        )[end]
        order = np.argsort(depth, kind="stable")
        self.start, self.end = start[order], end[order]
        self.piece = piece[order]
        self.score = score[order]
        self.best = np.full(node_offsets[-1], -np.inf)
        self.best[self.first] = 0
        for low, high in pairwise(run_offsets(depth[order]).tolist()):
            candidate_scores = self.best[self.start[low:high]] + self.score[low:high]
            np.maximum.at(self.best, self.end[low:high], candidate_scores)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best paths' pieces, per-string offsets and margins over the second-best paths.

        Ties between pieces ending at the same node are broken in favour of the longest. The margin
        is infinite if a string has only one path.
        """
        slack = self.best[self.end] - (self.best[self.start] + self.score)
        optimal_edges = np.flatnonzero(slack == 0)
        best_edge = np.zeros(len(self.best), np.intp)
        np.maximum.at(best_edge, self.end[optimal_edges], optimal_edges)
        slack[best_edge[self.end[optimal_edges]]] = np.inf
        node_margins = np.full(len(self.best), np.inf)
        np.minimum.at(node_margins, self.end, slack)

        on_path = np.zeros(len(self.best), bool)
        node, goal = self.last, self.first
        while (is_active := node != goal).any():
            node, goal = node[is_active], goal[is_active]
            on_path[node] = True
            node = self.start[best_edge[node]]
        path_nodes = np.flatnonzero(on_path)
        margins = np.minimum.reduceat(
            np.where(on_path, node_margins, np.inf), self.first
        )
        offsets = np.searchsorted(path_nodes, np.append(self.first, len(self.best)))
        return self.piece[best_edge[path_nodes]], offsets, margins

    def n_best(self, n: int) -> Iterator[list[Path]]:
        """Yield up to ``n`` best paths for each string, in descending score order."""
        order = np.argsort(self.end, kind="stable")
        in_edge_offsets = np.searchsorted(
            self.end[order], np.arange(len(self.best) + 1)
        ).data
        starts, pieces, scores = (
            x[order].data for x in (self.start, self.piece, self.score)
        )
        best = self.best.data

        def search(first: int, last: int) -> list[Path]:
            # A hypothesis is (-(heuristic + score), node, tie-breaker, score, linked list of pieces).
            paths, tie_breaker = [], count()
            agenda = [(-best[last], last, next(tie_breaker), 0.0, None)]
            while agenda:
                _, node, _, suffix_score, suffix = agenda.pop(0)
                if node == first:
                    paths.append(_backtrack(suffix_score, suffix))
                for edge in range(in_edge_offsets[node], in_edge_offsets[node + 1]):
                    start = starts[edge]
                    score = suffix_score + scores[edge]
                    extended_suffix = (pieces[edge], start - first, suffix)
                    insort(
                        agenda,
                        (
                            -(best[start] + score),
                            start,
                            next(tie_breaker),
                            score,
                            extended_suffix,
                        ),
                    )
                # Priorities are exact final scores, so lower-ranked hypotheses cannot reach the top n.
                del agenda[n - len(paths) :]
            return paths

        return map(search, self.first.tolist(), self.last.tolist())


def _backtrack(score: float, suffix: tuple | None) -> Path:
    path = Path(score, [], [])
    while suffix:
        piece, start, suffix = suffix
        path.pieces.append(piece)
        path.starts.append(start)
    return path


def _build_edges(data: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return the start, end, piece and score of all edges. A node's incoming edges are shortest first."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    unmatched_width = np.zeros(len(data), np.int8)
    unmatched_width[char_starts] = np.diff(char_starts, append=len(data))
    unmatched_width[data == _SEPARATOR] = 0
    edges = []
    for length, starts, pieces in vocabulary.matches(data):
        edges.append((starts, starts + length, pieces, vocabulary.scores[pieces]))
        if length <= 4:
            unmatched_width[starts[unmatched_width[starts] == length]] = 0
    columns = zip(_build_fallback_edges(data, unmatched_width, vocabulary), *edges)
    dtypes = (np.int32, np.int32, np.int32, np.float64)
    return [
        np.concatenate(chunks, dtype=dtype) for chunks, dtype in zip(columns, dtypes)
    ]


def _build_fallback_edges(
    data: np.ndarray, widths: np.ndarray, vocabulary: Vocabulary
) -> tuple:
    """Build edges for out-of-vocabulary characters, using byte fallback if the model supports it."""
    starts = np.flatnonzero(widths)
    penalty = vocabulary.scores[vocabulary.unknown]
    if vocabulary.byte_pieces is None:
        unknown_ids = np.full(len(starts), vocabulary.unknown)
        return (
            starts,
            starts + widths[starts],
            unknown_ids,
            np.full(len(starts), penalty),
        )
    positions = concat_ranges(starts, widths[starts])
    return (
        positions,
        positions + 1,
        vocabulary.byte_pieces[data[positions]],
        np.where(widths[positions] > 0, penalty, 0.0),
    )
