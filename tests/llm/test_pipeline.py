"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from kerbside.llm.common import materialise
from kerbside.llm.queries import read_corpus_table
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.plans import UNSCALABLE_OPERATORS, recorded_plans


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialise(stage(spark, docs, data_dir), name)
        assert docs.columns == input_columns + (
            ["shard", "slot"] if name == "sharding" else []
        )
        results[name] = docs.collect()
    return results


def test_each_stage_filters_expected_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    with recorded_plans(spark) as plans:
        output_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert not any(
        operator in plan for plan in plans for operator in UNSCALABLE_OPERATORS
    )

    # Synthetic cases: low-quality text, a duplicate with different whitespace, and benchmark contamination.
    first, second = sorted({row.text for row in output_rows if len(row.text) > 1500})[
        :2
    ]
    benchmark_text = corpus.read_rows(sample_dir, "benchmark", "text")[0][0]
    synthetic_rows = [
        (5001, first.replace(" ", "### ")),
        (5002, first.replace("\n", " ")),
        (5003, f"{second[:700]} {benchmark_text}"),
    ]
    input_df = docs.unionByName(
        corpus.create_documents_df(
            spark, synthetic_rows + corpus.make_edge_case_documents()
        ),
        allowMissingColumns=True,
    )
    results = run_stages(
        spark, corpus.with_conflicting_columns(input_df, "score", "copies"), sample_dir
    )

    filtered, deduplicated, decontaminated, resampled, _ = (
        {row.doc_id for row in rows} for rows in results.values()
    )
    assert (
        5001 not in filtered
        and 5002 in filtered - deduplicated
        and 5003 in deduplicated - decontaminated
    )
    assert (
        resampled < decontaminated < deduplicated < filtered
        and len(decontaminated) > 0.7 * docs.count()
    )
    assert_same_rows([row[:-2] for row in results["sharding"]], results["mixing"])
    corpus.assert_conflicting_columns_preserved(results["sharding"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = corpus.make_edge_case_documents()
    docs = corpus.create_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "en")
    )
    assert {
        (row.doc_id, row.text) for row in stage(spark, docs, sample_dir).collect()
    } <= set(rows)
    assert stage(spark, materialise(docs.limit(0), name), sample_dir).collect() == []
