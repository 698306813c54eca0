"""A SentencePiece vocabulary, indexed for vectorized matching and decoding."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from viewtide.llm.ragged import lengths_to_offsets, concat_ranges
from viewtide.llm.texts import to_binary_array, to_utf8_bytes

# SentencePiece's space symbol, and its penalty for unknown characters below the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10


class Vocabulary:
    """The pieces of a model as UTF-8 bytes, with their log probabilities and a trie over them.

    A unigram model provides its own log probabilities. A BPE model only ranks its pieces, so their
    probabilities are derived from the ranks using Zipf's law. The resulting best segmentation is
    valid input for the model, but may differ from the one produced by applying the BPE merges.
    """

    def __init__(self, serialized_model: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        piece_proto = model.SentencePiece
        normalizer_spec = model.normalizer_spec
        self.unknown = model.trainer_spec.unk_id
        self._prefix = b" " if normalizer_spec.add_dummy_prefix else b""
        needs_normalization = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._rewriting_model = serialized_model if needs_normalization else None
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "Models that put the space at the end of a piece are not supported."
            )

        piece_types = np.array([piece.type for piece in model.pieces])
        surfaces = [
            piece.piece.replace(SPACE_MARKER, " ").encode() for piece in model.pieces
        ]
        self.byte_pieces = (
            np.full(256, self.unknown) if piece_proto.BYTE in piece_types else None
        )
        for piece_id in np.flatnonzero(piece_types == piece_proto.BYTE):
            surfaces[piece_id] = bytes([int(surfaces[piece_id][1:-1], 16)])
            self.byte_pieces[ord(surfaces[piece_id])] = piece_id
        for piece_id in np.flatnonzero(piece_types == piece_proto.CONTROL):
            surfaces[piece_id] = b""
        surfaces[self.unknown] = model.trainer_spec.unk_surface.encode()
        self._surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surface_bounds = lengths_to_offsets(
            [len(surface) for surface in surfaces]
        )

        # float32 scores sum exactly in float64, so rounding cannot break ties between equal paths.
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        is_normal = piece_types == piece_proto.NORMAL
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            zipf_weights = 1 / np.arange(1, is_normal.sum() + 1)
            scores[is_normal] = np.log(zipf_weights / zipf_weights.sum())
        scores[self.unknown] = scores[is_normal].min() - UNKNOWN_PENALTY
        self.scores = scores.astype(np.float64)

        matchable_ids = np.flatnonzero(
            is_normal | (piece_types == piece_proto.USER_DEFINED)
        )
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in matchable_ids})
        # A byte pair cannot be split if it ends in a UTF-8 continuation byte or occurs in a piece.
        self._separable = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._separable[
            [a << 8 | b for p in matchable_ids for a, b in pairwise(surfaces[p])]
        ] = False

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a model file from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def _build_trie(self, piece_ids: dict[bytes, int]) -> None:
        """Build the trie. Node i is the i-th prefix, keyed by 256 * (parent + 1) + last byte."""
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)}
        )
        node_by_prefix = {b"": -1} | {
            prefix: node for node, prefix in enumerate(prefixes)
        }
        self._steps = pd.Index(
            [
                256 * (node_by_prefix[prefix[:-1]] + 1) + prefix[-1]
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all piece matches in ``data`` as (length, starts, piece IDs), shortest first.

        The trie is traversed from every byte offset at once. ``data`` must end with a sentinel byte
        that occurs in no piece.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.int64(-1)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(256 * (nodes + 1) + data[length:][starts])
            active_indices = np.flatnonzero(nodes >= 0)
            starts = starts[active_indices]
            nodes = nodes[active_indices]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            yield length, starts[match_indices], piece_ids[match_indices]

    def gaps(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no piece can span."""
        return self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def normalize(self, texts: pa.Array) -> list[bytes]:
        """Apply the model's normalization and dummy prefix, returning the bytes to segment."""
        if self._rewriting_model is None:
            return [text and self._prefix + text for text in to_utf8_bytes(texts)]
        normalized = self._processor.normalize(texts.fill_null("").to_pylist())
        return [text.replace(SPACE_MARKER, " ").encode() for text in normalized]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._rewriting_model)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each list of token IDs to bytes. Out-of-range IDs map to the unknown token."""
        ids = np.where((0 <= ids) & (ids < len(self.scores)), ids, self.unknown)
        lengths = np.diff(self._surface_bounds)[ids]
        data = self._surface_bytes[concat_ranges(self._surface_bounds[ids], lengths)]
        texts = to_binary_array(data, lengths_to_offsets(lengths)[offsets]).to_pylist()
        return [text.removeprefix(self._prefix) for text in texts]
