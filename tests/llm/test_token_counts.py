"""Tests for trie-based token counting, checked against per-word Viterbi segmentation."""

import math
import os
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.kernels import trie
from kerbside.llm.token_counts import count_tokens, read_vocabulary
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan


def with_byte_fallback(vocabulary):
    return {
        bytes([byte]): min(vocabulary.values()) - 10 for byte in range(256)
    } | vocabulary


def reference_token_counts(texts, vocabulary):
    costs = {
        piece: round(-log_prob * 1e6)
        for piece, log_prob in with_byte_fallback(vocabulary).items()
    }
    max_piece_length = max(map(len, costs))

    @cache
    def find_best_path(word):
        best = [(0, 0)]
        for stop in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(stop - max_piece_length, 0), stop)
                if word[start:stop] in costs
            )
            best.append(
                min(
                    (best[start][0] + costs[word[start:stop]], best[start][1] + 1)
                    for start in starts
                )
            )
        return best[-1]

    for text in texts:
        words = [b" " + word.encode() for word in corpus.split_words(text)]
        paths = list(map(find_best_path, words))
        yield len(words), sum(count for _, count in paths), -sum(
            cost for cost, _ in paths
        ) / 1e6


@settings(deadline=None)
@given(
    st.lists(st.text("abé ", max_size=30), min_size=1, max_size=6),
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4).map(str.encode),
        st.integers(-4, -1),
        min_size=1,
    ),
)
def test_trie_finds_optimal_segmentation_per_word(texts, vocabulary):
    actual = trie.count_tokens(
        pa.array(texts), trie.PieceTable(with_byte_fallback(vocabulary))
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == list(
        reference_token_counts(texts, vocabulary)
    )
    with patch.object(trie, "TRIE_DEPTH", 3):
        assert (
            trie.count_tokens(
                pa.array(texts), trie.PieceTable(with_byte_fallback(vocabulary))
            )
            == actual
        )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    rows = corpus.make_edge_case_documents() + [
        (1, "?" * 4094),
        (2, "?" * 4095),
        (3, "a " + "x12" * 9000 + " b"),
    ]
    vocabulary = {
        b" w": -1.0,
        b"xxx": -2.0,
        b"xx": -1.5,
        b"1": -3.0,
        b"12": -6.0,
        b"2": -3.0,
        "é".encode(): -2.0,
    }
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "n_tokens"
    )
    counts_df = count_tokens(docs, vocabulary, trie_bytes=500)
    assert "Exchange" not in get_executed_plan(counts_df)
    corpus.assert_conflicting_columns_preserved(result := counts_df.collect())
    expected = [
        (row[0], *counts)
        for row, counts in zip(
            rows, reference_token_counts([text for _, text in rows], vocabulary)
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_tokens, row.log_probability)
            for row in result
        ],
        expected,
    )
    assert (
        count_tokens(corpus.create_documents_df(spark, []), vocabulary).collect() == []
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies"
)
def test_token_counts_query_matches_reference_on_sample_corpus(spark, sample_dir):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    ids, texts = zip(*corpus.read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, *counts)
        for doc_id, counts in zip(ids, reference_token_counts(texts, vocabulary))
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
