"""Tests for the Bradley-Terry quality classifier."""

import random

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.kernels.signals import fit_bradley_terry
from kerbside.llm.quality import fit_quality_ranker
from kerbside.sources.tables import create_local_df
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def make_mixed_quality_corpus():
    """Return synthetic (doc_id, text) rows in which every fifth text is low quality."""
    rng = random.Random(4)

    def corrupt_text(text):
        return rng.choice(
            [
                text.replace(" ", "### "),
                text.upper().replace(" ", "!! "),
                f"{text[:5]} " * 80,
            ]
        )

    texts = [corpus.generate_text(rng, rng.randint(30, 200)) for _ in range(300)]
    return [
        (doc_id, text if doc_id % 5 else corrupt_text(text))
        for doc_id, text in enumerate(texts)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas().set_index("doc_id")
    labels = dict(corpus.read_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = scores[scores.held_out & scores.index.isin(labels)]
    assert len(scores) == len(corpus.read_rows(sample_dir, "documents", "doc_id"))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert (held_out.predicted == held_out.index.map(labels)).mean() >= 0.93


def test_rejects_unlabelled_low_quality_docs_despite_noisy_and_invalid_labels(spark):
    rows = make_mixed_quality_corpus()
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows + corpus.make_edge_case_documents()),
        "score",
        "good",
        "signals",
    )
    labels = [
        (doc_id, int((doc_id % 5 > 0) != (doc_id % 37 == 1))) for doc_id in range(200)
    ]
    labels += [(None, 0), (3, 1), (201, None), (202, 7), (203, 0), (203, 1), (777, 0)]
    ranker = fit_quality_ranker(docs, create_local_df(spark, labels, LABELS_SCHEMA))

    scored = ranker.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    corpus.assert_conflicting_columns_preserved(scored)
    accepted_df = ranker.accepted(docs)
    assert accepted_df.columns == docs.columns
    assert {
        row.doc_id for row in accepted_df.where("doc_id BETWEEN 200 AND 299").collect()
    } == {doc_id for doc_id in range(200, 300) if doc_id % 5}
    assert ranker == fit_quality_ranker(
        docs.repartition(5), create_local_df(spark, labels[::-1], LABELS_SCHEMA)
    )


def test_reject_share_sets_quantile_threshold(spark):
    docs = corpus.create_documents_df(spark, make_mixed_quality_corpus())
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)], LABELS_SCHEMA
    )
    ranker = fit_quality_ranker(docs, labels, reject_share=0.5, max_examples=15)
    assert 0.49 <= ranker.rejected_share <= 0.5
    assert ranker.accepted(docs).count() == round(300 * (1 - ranker.rejected_share))


def test_accepts_all_documents_without_preference_pairs(spark):
    negative_labels = create_local_df(spark, [(9004, 0)], LABELS_SCHEMA)
    docs = corpus.create_documents_df(spark, corpus.make_edge_case_documents())
    empty_df = corpus.create_documents_df(spark, [])
    scored = fit_quality_ranker(docs, negative_labels).score(docs).collect()
    assert {(row.score, row.predicted) for row in scored} == {(0.5, 1)}
    assert fit_quality_ranker(empty_df, negative_labels).score(empty_df).collect() == []


def test_bradley_terry_recovers_weights_from_pairwise_comparisons():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((50_000, 3))
    is_preferred = rng.random(50_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted_weights = fit_bradley_terry(
        np.where(is_preferred[:, None], differences, -differences), 1e-9
    )
    assert fitted_weights == pytest.approx(weights, abs=0.06)
