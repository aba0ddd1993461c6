"""Tests for random-projection forest nearest-neighbour search, checked against brute force."""

import math
from itertools import islice

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.kernels.forest import RandomProjectionForest
from kerbside.llm.neighbours import nearest_neighbours
from kerbside.sources.tables import create_local_df
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def assert_neighbour_recall(result, ids, vectors, query_ids, k):
    actual = result.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert sorted(set(actual.query_id)) == sorted(query_ids)
    for query_id, rows in actual.groupby("query_id"):
        scores = dict(zip(ids, vectors @ vectors[ids.index(query_id)]))
        del scores[query_id]
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert list(rows.score) == pytest.approx(
            [scores[vec_id] for vec_id in rows.vec_id], rel=1e-12
        )
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            set(zip(-rows.score, rows.vec_id))
        )
        hits += len(
            set(rows.vec_id)
            & set(
                sorted(scores, key=lambda vec_id: (-round(scores[vec_id], 9), vec_id))[
                    :k
                ]
            )
        )
    assert hits / (k * len(query_ids)) >= 0.9


def test_neighbours_query_schema_and_recall_on_sample_embeddings(spark, sample_dir):
    ids, vectors = zip(
        *corpus.read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    result = queries.embedding_neighbours(spark, sample_dir)
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_neighbour_recall(
        result,
        list(ids),
        np.array(vectors),
        [vec_id for vec_id in ids if vec_id % 20 == 0],
        20,
    )


def test_recall_with_split_leaves_uneven_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9000, 16)) * rng.lognormal(sigma=0.5, size=(9000, 1))
    vectors[::3] = 4 * vectors[1]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = nearest_neighbours(df, df.where("vec_id % 100 = 0"), 10, cell_values=1000)
    assert_neighbour_recall(result, list(range(9000)), vectors, range(0, 9000, 100), 10)


@pytest.mark.parametrize("n_huge", [1, 60])
def test_every_query_returns_neighbours_with_extreme_norm_outliers(spark, n_huge):
    vectors = np.random.default_rng(3).standard_normal((2000, 24))
    vectors[:n_huge] *= 1e30
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = nearest_neighbours(df, df.where("vec_id % 10 = 0"), 40)
    assert_neighbour_recall(result, list(range(2000)), vectors, range(0, 2000, 10), 40)


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    edge_case_rows = [(None, [9.0, 9.0]), (5, [0.5, 1.0, 1.0])]
    df = create_local_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, *edge_case_rows], SCHEMA
    )
    df = corpus.with_conflicting_columns(df, "id", "vector", "shard", "score")
    result = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10")).drop(
        "trial_recall"
    )
    assert_same_rows(
        result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 5, 0.5), (1, 4, 4, -1.0)]
    )
    assert (
        nearest_neighbours(df.limit(0), df).isEmpty()
        and nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_forest_search_finds_neighbours_early_and_visits_all_leaves():
    vectors = np.random.default_rng(2).standard_normal((5000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = RandomProjectionForest(vectors[:2000], trees=8, depth=7, seed=0)
    leaves = forest.leaves_of(vectors)
    hits = [
        np.isin(
            leaves[np.argsort(-vectors @ query)[:5]],
            list(islice(forest.search(query), 20)),
        ).any(axis=1)
        for query in vectors[-50:]
    ]
    assert np.mean(hits) > 0.95 and np.bincount(leaves.ravel()).max() < 100
    assert sorted(forest.search(vectors[0])) == list(range(8 * 128))
