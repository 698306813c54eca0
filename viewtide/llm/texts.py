"""Finding and hashing the words of many texts at once, inside a task."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    split_by_size,
    concat_ranges,
    segment_sums,
)

# Tasks work on this much text at a time, or on one text if it is longer.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """A table that holds 1 for each byte that matches ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Every character beyond ASCII counts as a letter.
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def slice_texts(column: pa.Array, limit: int = SLICE_BYTES) -> list[pa.Array]:
    """Cut a column of texts into parts of about ``limit`` bytes. No text is cut."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    return [column[part] for part in split_by_size(sizes, limit)]


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_little_endian(
    data: bytes, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """The ``widths`` bytes, at most eight, at each of ``starts`` as a little-endian number."""
    overlapping = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return overlapping[starts] & _LOW_BYTE_MASKS[widths]


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, bounds: np.ndarray
) -> pa.Array:
    """The stretches of ``data`` between consecutive ``bounds``, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """Texts in one buffer, each followed by a line feed so that no word runs into the next."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        parts = to_utf8_bytes(column)
        return cls(
            b"\n".join([*parts, b""]),
            lengths_to_offsets([len(part) + 1 for part in parts]),
        )

    def lower(self) -> "Texts":
        """With A to Z in lower case, and nothing else changed."""
        return Texts(self.data.lower(), self.bounds)

    def marks(self, members: bytes) -> np.ndarray:
        """For each byte, whether it is in the :func:`byte_class` ``members``."""
        return np.frombuffer(self.data.translate(members), bool)

    def words(self, members: bytes = NOT_SPACE) -> "Words":
        """The longest stretches of bytes in ``members``."""
        edges = np.flatnonzero(np.diff(self.marks(members), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The words of several texts: where each lies in the buffer, and which each text has."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return parent_indices(self.bounds)

    def strings(self, chosen: np.ndarray | slice = slice(None)) -> pa.Array:
        """The bytes of the ``chosen`` words."""
        edges = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = to_binary_array(self.texts.data, edges)
        return words_and_gaps.take(2 * np.arange(len(self.starts))[chosen])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word. Different seeds give independent hashes."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        at = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        left = np.repeat(self.ends, n_chunks) - at
        chunks = read_little_endian(self.texts.data, at, np.minimum(left, 8))
        salt = np.uint64((seed + 1) * _GOLDEN_RATIO % 2**64)
        running = np.zeros(len(chunks) + 1, np.uint64)
        np.cumsum(mix64(mix64(chunks + salt) + left.view(np.uint64)), out=running[1:])
        return np.diff(running[lengths_to_offsets(n_chunks)])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of all ``size`` consecutive words of one text, and the texts' bounds."""
        per_text = np.maximum(self.counts() - size + 1, 0)
        return concat_ranges(self.bounds[:-1], per_text), lengths_to_offsets(per_text)

    def covered(self, first: np.ndarray, size: int) -> np.ndarray:
        """For each word, whether it lies in one of the distinct windows that open at ``first``."""
        change = np.zeros(len(self.starts) + 1, np.int32)
        change[first] += 1
        change[first + size] -= 1
        return np.cumsum(change[:-1]) > 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of one value per word."""
        return segment_sums(values, self.bounds)


def rolling_hashes(
    hashes: np.ndarray, first: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    """A hash of each ``hashes[first:first + size]``, in time that does not depend on ``size``.

    It is a polynomial in the word hashes, taken as the difference of two prefix sums.
    """
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_GOLDEN_RATIO, pow(_GOLDEN_RATIO, -1, 2**64))
    )
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=running[1:])
    return mix64((running[first + size] - running[first]) * inverses[first])
