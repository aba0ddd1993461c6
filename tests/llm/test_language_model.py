"""Test the hidden Markov language model against unigram counts and brute-force sums over all state paths."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm import queries
from kerbside.llm.kernels.markov import (
    HiddenMarkovModel,
    expected_counts,
    log10_likelihoods,
)
from kerbside.llm.language_model import score_texts
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_unigram_scores(rows, is_held_out):
    doc_tokens = [
        [*corpus.split_words(corpus.lower_ascii(text)), None] for _, text in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, doc_tokens)
        if not is_held_out(row[0])
        for token in tokens
    )
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.1 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, doc_tokens):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), n_tokens, score


def test_hmm_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    result = queries.markov_scores(spark, sample_dir).collect()
    rows = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:6] for row in result],
        reference_unigram_scores(rows, lambda n: zlib.crc32(b"%d" % n) % 10 == 0),
    )
    held_out = [row for row in result if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )


def test_single_state_hmm_matches_unigram_model_including_words_looked_up_by_join(
    spark,
):
    rng = random.Random(7)
    rows = [
        (doc_id, corpus.generate_text(rng, 40, 300) + " THE the of")
        for doc_id in range(60)
    ] + corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "row", "score", "held_out"
    )
    result = score_texts(
        docs, col("doc_id") % 7 == 0, 1, 1, emitted_words=2, listed_words=3000
    ).collect()
    assert_same_rows(
        [row[:6] for row in result],
        reference_unigram_scores(rows, lambda n: n is not None and n % 7 == 0),
    )
    assert [row.score for row in result] == pytest.approx(
        [row.base_score for row in result]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    result = score_texts(
        corpus.create_documents_df(spark, [(1, "a b"), (2, None)]),
        lit(True),
        iterations=1,
    )
    assert_same_rows(
        result, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert (
        score_texts(
            corpus.create_documents_df(spark, []), lit(False), iterations=1
        ).collect()
        == []
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    hmm = HiddenMarkovModel(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    sequences = [[0, 1], [3, 2, 2, 0, 1], [2], [1, 3, 0, 0, 2]]
    likelihoods = []
    counts = HiddenMarkovModel(*map(np.zeros_like, hmm))
    for sequence in sequences:
        path_probs = {
            path: hmm.initial[path[0]]
            * math.prod(hmm.transitions[transition] for transition in pairwise(path))
            * hmm.emissions[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            counts.initial[path[0]] += prob / likelihoods[-1]
            np.add.at(counts.emissions, (sequence, path), prob / likelihoods[-1])
            for transition in pairwise(path):
                counts.transitions[transition] += prob / likelihoods[-1]

    encoded = pa.array([np.array(sequence, "<u2").tobytes() for sequence in sequences])
    assert log10_likelihoods(encoded, hmm).to_pylist() == pytest.approx(
        np.log10(likelihoods)
    )
    (actual,) = expected_counts([pa.record_batch({"symbols": encoded})], hmm, stretch=5)
    assert actual.to_pandas().drop(columns="line").to_numpy() == pytest.approx(
        np.vstack(counts)
    )


def test_long_sequence_does_not_underflow():
    hmm = HiddenMarkovModel(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((1000, 2), 0.001)
    )
    assert log10_likelihoods(
        pa.array([bytes(20_000)]), hmm
    ).to_pylist() == pytest.approx([-30_000])
