"""Tests for word tokenisation, word hashing and Arrow rebatching."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.kernels.arrays import slice_by_bytes, rebatch_by_key
from kerbside.llm.kernels.words import LOWER_CASE_TABLE, TokenisedTexts
from tests.llm.corpus import lower_ascii, split_words

texts = st.lists(
    st.none() | st.text("aAbZÉ漢\x00\x1c  \t\n\r\x0b\x0c", max_size=60),
    min_size=2,
    max_size=8,
)


@given(texts)
def test_splits_words_on_ascii_whitespace(values):
    words = TokenisedTexts(pa.array(values, pa.string())[1:], LOWER_CASE_TABLE)
    expected = [split_words(lower_ascii(value)) for value in values[1:]]
    indices = np.arange(len(words))
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.phrases(indices, indices + 1)] == sum(
        expected, []
    )


@given(st.lists(st.text("a\x00", min_size=1, max_size=20), min_size=1, max_size=40))
def test_word_hashes_are_consistent_and_do_not_collide(values):
    hashes = TokenisedTexts(pa.array([" ".join(values)])).hashes().tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


def test_slice_by_bytes_splits_column_at_byte_limit():
    slices = slice_by_bytes(pa.array(["aaaa", None, "bbbb", "c" * 30, "", "d"]), 8)
    assert [(part.start, part.stop) for part in slices] == [(0, 3), (3, 4), (4, 6)]


@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatching_never_splits_key_across_batches(keys, batch_rows, block_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    blocks = [
        block["key"].to_pylist()
        for block in rebatch_by_key(batches, ["key"], block_rows)
    ]
    assert sum(blocks, []) == keys
    assert sum(len(set(block)) for block in blocks) == len(set(keys))
