"""Tests for suffix-array and FM-index deduplication, checked against a brute-force n-gram index."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from kerbside.llm import queries
from kerbside.llm.kernels.fm_index import FMIndex, repeats_by_backward_search
from kerbside.llm.kernels.pieces import list_pieces
from kerbside.llm.kernels.suffixes import repeats_by_suffixes
from kerbside.llm.passages import BLOCK_PIECES, MAX_GROUP_SIZE, find_passages
from kerbside.llm.queries_sql import SUBSTRING_DEDUP_SQL
from kerbside.llm.substring_dedup import remove_repeated_substrings
from kerbside.llm.suffix_dedup import remove_later_repeats
from tests.llm import corpus
from tests.llm.corpus import split_words
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import simulate_executor_loss


def find_repeated_positions(rows, window):
    """Return each row's word positions in repeated n-grams, both including and excluding first occurrences."""
    ngram_index = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            ngram_index[" ".join(words[start : start + window])].append(
                ((doc_id is None, doc_id or 0, start), row_index)
            )
    repeated, later = ([set() for _ in rows] for _ in range(2))
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        earliest = min(occurrences)[0]
        for location, row_index in occurrences:
            repeated[row_index].update(range(location[2], location[2] + window))
            later[row_index].update(
                range(location[2], location[2] + window) if location > earliest else ()
            )
    return repeated, later


def remove_words_at(text, positions):
    return " ".join(
        word
        for position, word in enumerate(split_words(text))
        if position not in positions
    )


def make_overlapping_corpus(window):
    """Return documents with exact duplicates, near duplicates and overlapping excerpts.

    Includes passages around the length threshold and one passage shared by about a third of the documents.
    """
    rng = random.Random(5)
    passages = [corpus.generate_text(rng, window + extra) for extra in (-1, 0, 1, 30)]
    boilerplate = corpus.generate_text(rng, window + 3)
    source_words = corpus.generate_text(rng, 4 * window).split()
    texts = [
        f"{corpus.generate_text(rng, 20)}\n{passage}\t{corpus.generate_text(rng, 9)}"
        for passage in passages * 2
    ]
    texts += [
        f"{corpus.generate_text(rng, 15)} {boilerplate} {corpus.generate_text(rng, 15)}"
        for _ in range(40)
    ]
    texts += [" ".join(source_words)] * 25 + [f"{passages[3]} between {passages[3]}"]
    for _ in range(30):
        edited = source_words[rng.randrange(window) :]
        edited[rng.randrange(len(edited))] = "edit"
        texts.append(" ".join(edited))
    texts += [corpus.generate_text(rng, 100) for _ in range(20)]
    rng.shuffle(texts)
    duplicate_row = (500, corpus.generate_text(rng, 2 * window))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        duplicate_row,
        *corpus.make_edge_case_documents(),
    ]


@pytest.mark.parametrize("limits", [{}, {"max_group": 3, "block_suffixes": 7}])
def test_suffix_dedup_keeps_only_first_occurrence(spark, limits):
    rows = make_overlapping_corpus(50)
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "n_removed"
    )
    result = remove_later_repeats(docs, **limits).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_repeated,
            [position for span in row.removed_spans for position in range(*span)],
            " ".join(split_words(row.text)) if row.n_removed else row.text,
        )
        for row in result
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(repeated),
            sorted(later),
            remove_words_at(text, later) if later else text,
        )
        for (doc_id, text), repeated, later in zip(
            rows, *find_repeated_positions(rows, 50)
        )
    ]
    assert_same_rows(actual, expected)
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("limits", [{}, {"max_group": 3, "shard_pieces": 7}])
def test_substring_dedup_removes_all_occurrences(spark, limits):
    rows = make_overlapping_corpus(35)
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "n_words"
    )
    result = remove_repeated_substrings(docs, keep_layout=False, **limits).collect()
    expected = [
        (doc_id, len(split_words(text)), len(repeated), remove_words_at(text, repeated))
        for (doc_id, text), repeated in zip(rows, find_repeated_positions(rows, 35)[0])
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_removed, row.text) for row in result], expected
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_result_is_unchanged_after_executor_loss(spark):
    deduplicated_df = remove_repeated_substrings(
        corpus.create_documents_df(spark, make_overlapping_corpus(35)), max_group=3
    )
    expected = deduplicated_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(deduplicated_df, expected)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = corpus.create_documents_df(
        spark, [(1, " a b c "), (2, "x\n\ny a\tb c\nz  w"), (3, "a b c")]
    )
    result = remove_later_repeats(docs, 3).orderBy("doc_id").collect()
    assert [row.text for row in result] == [" a b c ", "x\n\ny z  w", ""]


@pytest.mark.parametrize("operator", [remove_later_repeats, remove_repeated_substrings])
def test_handles_empty_input_and_invalid_utf8(spark, operator):
    assert operator(corpus.create_documents_df(spark, [])).collect() == []
    # Synthetic text with deliberately invalid UTF-8 bytes.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF20C3")).cast("string").alias("text")
    )
    assert tuple(operator(malformed_df).select("n_words", "n_removed").first()) == (
        2,
        0,
    )


def test_dedup_queries_match_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )
    expected = [
        (row[0], len(repeated), len(later))
        for row, repeated, later in zip(rows, *find_repeated_positions(rows, 50))
    ]
    result = queries.suffix_array_dedup(spark, sample_dir)
    assert_same_rows(result.select("doc_id", "n_repeated", "n_removed"), expected)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=9, max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_search_kernels_find_all_repeats_among_near_matches(texts, window):
    rows = list(enumerate(map(" ".join, texts)))
    docs = pa.record_batch(
        {
            "doc": range(len(rows)),
            "variant": [0] * len(rows),
            "text": [text for _, text in rows],
        }
    )
    (pieces,) = list_pieces([docs], window, (window + 2) // 3)
    piece_texts = [
        " ".join(texts[row["doc"]][row["start"] :][: row["length"]])
        for row in pieces.to_pylist()
    ]
    pieces = pieces.append_column("text", pa.array(piece_texts))

    def get_covered_positions(search, only_removed):
        positions = [set() for _ in rows]
        for span in pa.Table.from_batches(search(pieces, window)).to_pylist():
            if span["removed"] or not only_removed:
                positions[span["doc"]].update(range(span["start"], span["stop"]))
        return positions

    repeated, later = find_repeated_positions(rows, window)
    assert (
        get_covered_positions(repeats_by_backward_search, True)
        == get_covered_positions(repeats_by_suffixes, False)
        == repeated
    )
    assert get_covered_positions(repeats_by_suffixes, True) == later


@settings(deadline=None)
@given(
    st.lists(st.text("abcde", min_size=1, max_size=30), max_size=5),
    st.text("abcde", min_size=1, max_size=20),
)
def test_matching_statistics_for_unindexed_text(texts, query):
    texts = [*texts, "abcde"]

    def encode(text):
        return np.array([ord(letter) - ord("a") + 1 for letter in text])

    index = FMIndex(encode("".join(texts)), np.cumsum([0, *map(len, texts)]))
    stops = np.arange(len(query) + 1)
    expected = [
        max(n for n in range(stop + 1) if query[stop - n : stop] in "$".join(texts))
        for stop in stops
    ]
    assert (
        index.matching_statistics(
            encode(query), np.zeros_like(stops), stops, times=1
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("search", "hot_id"), [(repeats_by_suffixes, 5), (repeats_by_backward_search, None)]
)
def test_passage_count_is_bounded_for_duplicate_rows(spark, search, hot_id):
    text = corpus.generate_text(random.Random(8), 80)
    docs = corpus.create_documents_df(spark, [(1, text), *[(hot_id, text)] * 3000])
    assert find_passages(docs, 35, search, MAX_GROUP_SIZE, BLOCK_PIECES).count() < 500


def test_returns_result_for_every_duplicate_row(spark):
    rng = random.Random(9)
    single_id_text, shared_text, unique_text = (
        corpus.generate_text(rng, 60) for _ in range(3)
    )
    rows = [
        (1, shared_text),
        (3, unique_text),
        *[(3, single_id_text), (None, shared_text), (None, None)] * 500,
    ]
    docs = corpus.create_documents_df(spark, rows)
    suffix_dedup_df = remove_later_repeats(docs).select(
        "doc_id", "n_repeated", "n_removed"
    )
    assert_same_rows(
        suffix_dedup_df,
        [(1, 60, 0), (3, 0, 0), *[(3, 60, 0), (None, 60, 60), (None, 0, 0)] * 500],
    )
    substring_dedup_df = remove_repeated_substrings(docs).select("doc_id", "n_removed")
    assert_same_rows(
        substring_dedup_df, [(1, 60), (3, 0), *[(3, 60), (None, 60), (None, 0)] * 500]
    )
