"""Tests for sharding by histogram sort."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.llm import queries
from kerbside.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan, recorded_plans


def text_size_bytes(text):
    return len((text or "").encode()) + 1


def shard_sizes(rows, shards):
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), [0] * shards
    for shard, slot, size in rows:
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("shards", [1, 3, 8, 20])
def test_shards_are_balanced_with_heavily_duplicated_text(spark, shards):
    rng = random.Random(shards)
    rows = [
        (
            doc_id,
            corpus.generate_text(rng, rng.randint(1, 9)) if doc_id % 3 else "hot " * 8,
        )
        for doc_id in range(30_000)
    ]
    result = assign_shards(corpus.create_documents_df(spark, rows), shards).collect()
    assert_same_rows([(row.doc_id, row.text) for row in result], rows)
    sizes = shard_sizes(
        [(row.shard, row.slot, text_size_bytes(row.text)) for row in result], shards
    )
    assert sizes == pytest.approx([sum(sizes) / shards] * shards, rel=0.01)


@pytest.mark.parametrize(
    ("shards", "hot_ids"), [(1, [7]), (8, [None]), (20, [1, 2, 4, 5])]
)
def test_heavily_duplicated_rows_are_distributed_across_shards_and_partitions(
    spark, shards, hot_ids
):
    rng = random.Random(shards)
    rows = [
        (
            (i, corpus.generate_text(rng, 5))
            if i % 3
            else (rng.choice(hot_ids), "hot " * 8)
        )
        for i in range(9000)
    ]
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    result = (
        assign_shards(docs, shards).withColumn("task", spark_partition_id()).collect()
    )
    assert_same_rows([(row.doc_id, row.text) for row in result], rows)
    corpus.assert_conflicting_columns_preserved(result)
    sizes = shard_sizes(
        [(row.shard, row.slot, text_size_bytes(row.text)) for row in result], shards
    )
    assert sizes == pytest.approx([sum(sizes) / shards] * shards, rel=0.01)
    assert max(Counter(row.task for row in result).values()) < len(rows) / 5


def test_small_duplicate_groups_stay_in_one_shard(spark):
    docs = corpus.create_documents_df(
        spark, [(doc_id, f"text {doc_id % 47:02d}") for doc_id in range(2000)]
    )
    result = assign_shards(docs, 4).collect()
    assert len({(row.text, row.shard) for row in result}) == 47
    assert shard_sizes(
        [(row.shard, row.slot, 1) for row in result], 4
    ) == pytest.approx([500] * 4, abs=43)


@pytest.mark.parametrize("shards", [2, 30])
def test_assigns_unique_slots_to_edge_case_rows(spark, shards):
    rows = corpus.make_edge_case_documents()
    result = assign_shards(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "slot", "size"
        ),
        shards,
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in result], rows)
    shard_sizes([(row.shard, row.slot, 0) for row in result], shards)
    corpus.assert_conflicting_columns_preserved(result)
    assert assign_shards(corpus.create_documents_df(spark, []), shards).collect() == []


def test_balanced_shards_query_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    with recorded_plans(spark) as plans:
        result = queries.balanced_shards(spark, sample_dir)
        assert get_executed_plan(result).count("Exchange") == 1
        result = result.collect()
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas")
    )
    rows = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, text_size_bytes(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    sizes = shard_sizes([(row.shard, row.slot, row.size) for row in result], 8)
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in result)
    )


def test_shards_round_trip_and_are_independent_of_input_order(spark, tmp_path):
    docs = corpus.create_documents_df(
        spark, [(doc_id, f"text {doc_id % 70}") for doc_id in range(200)]
    )
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    expected_df = assign_shards(docs.repartition(7), 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(expected_df.columns),
        expected_df.collect(),
    )
