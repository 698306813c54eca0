"""Test the vectorised word tokenizer against a regex-based reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from viewtide.llm.texts import Texts, rolling_hashes, slice_texts

TEXTS = st.lists(
    st.none() | st.text(" \t\nab\x00é\u00a0🙂", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = Texts.of(pa.array(texts, pa.string())).words()
    expected = [split_words(text) for text in texts]
    assert words.counts().tolist() == [len(tokens) for tokens in expected]
    assert words.strings().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]

    windows = [
        tuple(tokens[i : i + window_size])
        for tokens in expected
        for i in range(len(tokens) - window_size + 1)
    ]
    hashes = rolling_hashes(
        words.hashes(), words.windows(window_size)[0], window_size
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_words_differing_only_in_length_or_chunk_order_do_not_collide():
    similar = [
        "a",
        "a\x00",
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    words = Texts.of(pa.array([" ".join(similar)])).words()
    assert len(np.unique([words.hashes(0), words.hashes(1)])) == 2 * len(similar)


def test_slice_texts_preserves_whole_texts_and_order():
    slices = slice_texts(pa.array(EDGE_CASE_TEXTS), limit=100)
    assert len(slices) > 3
    assert [text for batch in slices for text in batch.to_pylist()] == EDGE_CASE_TEXTS
