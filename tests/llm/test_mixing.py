"""Tests for data mixing with soft domain membership."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.llm import queries
from kerbside.llm.mixing import (
    DomainClassifier,
    fit_rates,
    resample_corpus,
    plan_mixture,
)
from kerbside.sources.tables import create_local_df
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.plans import recorded_plans

POSTERIORS_SCHEMA = "doc long, n_rows long, n_tokens long, posteriors array<double>"


def test_soft_mixture_query_matches_target_weights_without_python_udfs(
    spark, sample_dir
):
    with recorded_plans(spark) as plans:
        result = queries.soft_mixture(spark, sample_dir).collect()
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas")
    )
    rows = corpus.read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, len(corpus.split_words(text))) for doc_id, text, _ in rows],
    )
    languages = {doc_id: lang for doc_id, _, lang in rows}
    assert (
        np.mean(
            [
                max(row.posteriors, key=row.posteriors.get) == languages[row.doc_id]
                for row in result
            ]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens for row in result)
    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[lang] for row in result
        )
        sampled_tokens = sum(
            row.copies * row.n_tokens * row.posteriors[lang] for row in result
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=1e-4)
        assert sampled_tokens / total_tokens == pytest.approx(weight, abs=0.04)


def test_rates_match_targets_with_high_entropy_posteriors(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([1.5, 0.5, 0.5], 400)
    df = create_local_df(
        spark,
        zip(range(400), [1] * 400, tokens.tolist(), posteriors.tolist()),
        POSTERIORS_SCHEMA,
    )
    mixture = fit_rates(df, [1, 2, 1], tokens=40_000, max_rate=2.0, tolerance=1e-3)
    rates = mixture.rates.orderBy("doc").toPandas().rate.to_numpy()
    assert rates.min() == 0 and rates.max() <= 2
    assert (rates * tokens) @ posteriors == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx([10_000, 20_000, 10_000], abs=40)


def test_rate_is_capped_when_target_is_infeasible(spark):
    df = create_local_df(
        spark, [(1, 1, 990, [1.0, 0.0]), (2, 2, 5, [0.0, 1.0])], POSTERIORS_SCHEMA
    )
    assert fit_rates(df, [1, 1]).expected == pytest.approx([500, 40])


def test_handles_edge_cases_and_skewed_or_missing_sources(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, corpus.generate_text(rng, 50, 200, "w" if doc_id % 4 else "b"))
        for doc_id in range(200)
    ]
    rows += [(200, "w1 b1"), *corpus.make_edge_case_documents()]
    source = when(
        col("doc_id").between(0, 199),
        when(col("doc_id") % 4 > 0, "web").otherwise("books"),
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "rate", "copies"
    ).withColumn("source", source)
    targets = {"web": 1, "books": 1, "absent": 5}
    classifier = DomainClassifier.fit(docs, "source", list(targets), examples=40)

    corpus.assert_conflicting_columns_preserved(
        plan := plan_mixture(docs, classifier, targets).collect()
    )
    token_counts = [(doc_id, len(corpus.split_words(text))) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in plan], token_counts)
    assert all(
        row.posteriors == {"web": 0.5, "books": 0.5} for row in plan if not row.n_tokens
    )
    book_tokens = sum(row.rate * row.n_tokens * row.posteriors["books"] for row in plan)
    assert book_tokens == pytest.approx(sum(row.n_tokens for row in plan) / 2, rel=1e-3)

    resampled_df = resample_corpus(docs, classifier, targets)
    assert resampled_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.text, "mine") for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.text, row.copies) for row in resampled_df.collect())
        == expected
    )


def test_matches_target_weights_with_heavily_duplicated_row(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, corpus.generate_text(rng, 20, 200, "w" if doc_id % 4 else "b"))
        for doc_id in range(4000)
    ]
    rows += [rows[1]] * 2000
    source = when(col("doc_id") % 4 > 0, "web").otherwise("books")
    docs = corpus.create_documents_df(spark, rows).withColumn("source", source)
    targets = {"web": 1, "books": 1}
    resampled_df = resample_corpus(
        docs, DomainClassifier.fit(docs, "source", list(targets)), targets
    )
    assert dict(resampled_df.groupBy("source").count().collect()) == pytest.approx(
        {"web": 3000, "books": 3000}, rel=0.03
    )


@pytest.mark.parametrize(
    ("rows", "source"),
    [([], "web"), ([(1, "a b")], None), ([(1, None), (2, " ")], "web")],
)
def test_resampling_is_noop_without_training_data(spark, rows, source):
    docs = corpus.create_documents_df(spark, rows).withColumn(
        "source", lit(source).cast("string")
    )
    assert_same_rows(
        resample_corpus(
            docs, DomainClassifier.fit(docs, "source", ["web"]), {"web": 1}
        ).drop("source"),
        rows,
    )
