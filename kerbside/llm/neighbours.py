"""Approximate nearest-neighbour search by inner product, using a forest of random-projection trees.

The trees are small and are serialised with each task; leaf contents are partitioned across the cluster. One
shuffle by leaf co-locates vectors and queries, so a query scans only its own leaves rather than the whole table.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    dense_rank,
    exists,
    forall,
    lit,
    posexplode,
    xxhash64,
)

from kerbside.llm.common import sample_by_hash, materialise
from kerbside.llm.kernels import forest as kernel
from kerbside.llm.kernels.forest import RandomProjectionForest, as_matrix
from kerbside.sources.tables import create_local_df

N_NEIGHBOURS = 20
N_TREES = 8
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 128
SAMPLE_VALUES = 1 << 23
CELL_VALUES = 1 << 18

_CANDIDATES_SCHEMA = "digest long, vec_id array<long>, score array<double>"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, trial_recall double"
)
_SAMPLE_PER_LEAF = 32


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    n_trees: int = N_TREES,
    target_recall: float = TARGET_RECALL,
    n_calibration_queries: int = CALIBRATION_QUERIES,
    sample_values: int = SAMPLE_VALUES,
    cell_values: int = CELL_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product, excluding its own id.

    Both tables have `vec_id` and `embedding`; other columns are ignored. The splits are fitted on a
    sample of at most `sample_values` scalars, then every vector is indexed in every tree. A query
    traverses all trees with one priority queue, and the vectors in the leaves it probes are reranked
    exactly. Each leaf is split into cells of about `cell_values` scalars, all of which are searched.
    The probe count is tuned to reach `target_recall` against brute force on `n_calibration_queries` queries.

    Returns `query_id`, a 1-based `rank`, `vec_id`, a double-precision `score`, and the measured
    `trial_recall`. Ties go to the smaller `vec_id`. Rows with a null id, and vectors that are null,
    zero, or contain a null or non-finite value, are ignored. Shorter vectors are zero-padded.
    Duplicate rows count once. A query with fewer than `k` candidates returns all of them, possibly none.
    """
    if min(k, n_trees, n_calibration_queries) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "neighbours, trees and trial queries must be positive, and recall above 0 and at most 1"
        )
    # Fetch one extra neighbour, since a query may match itself.
    search_k = k + 1
    vectors, queries = materialise(
        _limit_duplicates(_filter_valid_vectors(vectors), search_k), "vectors"
    ), _filter_valid_vectors(queries)
    unique_queries = materialise(
        queries.select("digest", "vector").distinct(), "queries"
    )
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        df.agg(count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, unique_queries)
    )
    if not n_vectors or not n_queries:
        return create_local_df(vectors.sparkSession, [], _RESULT_SCHEMA)

    width = max(max_vector_dim, max_query_dim)
    forest, leaf_fractions = _build_forest(
        vectors, n_vectors, width, search_k, n_trees, sample_values, seed
    )
    n_leaves, measured_recall = _calibrate(
        forest,
        vectors,
        _collect_sample(unique_queries, n_queries, n_calibration_queries),
        search_k,
        target_recall,
    )
    cells_per_leaf = np.maximum(
        np.ceil(leaf_fractions * n_vectors * width / cell_values), 1
    ).astype(np.int64)
    neighbours = materialise(
        _search_forest(
            forest, cells_per_leaf, n_leaves, vectors, unique_queries, search_k
        ),
        "neighbours",
    )

    non_self_hits = F.filter(
        arrays_zip("vec_id", "score"), lambda hit: hit["vec_id"] != col("query_id")
    )
    return (
        queries.select(col("id").alias("query_id"), "digest")
        .distinct()
        .join(neighbours, "digest")
        .select(
            "query_id", posexplode(F.slice(non_self_hits, 1, k)).alias("place", "hit")
        )
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.*",
            lit(measured_recall).alias("trial_recall"),
        )
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("digest", xxhash64("vector"))


def _limit_duplicates(df: DataFrame, limit: int) -> DataFrame:
    """Keep the `limit` smallest ids per distinct vector. The rest always lose the tie, and Spark prunes them map-side."""
    rank = dense_rank().over(Window.partitionBy("digest", "vector").orderBy("id"))
    return (
        df.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _collect_sample(df: DataFrame, n_rows: int, size: int) -> pa.RecordBatch:
    return pa.concat_batches(
        sample_by_hash(df, n_rows, size, *df.columns).toArrow().to_batches()
    )


def _build_forest(
    vectors: DataFrame,
    n_vectors: int,
    width: int,
    k: int,
    n_trees: int,
    sample_values: int,
    seed: int,
) -> tuple[RandomProjectionForest, np.ndarray]:
    """Build a forest and estimate the fraction of vectors in each leaf. A full leaf holds at least `k` vectors.

    Leaves per tree scale with the square root of the row count, which balances query replication against reranking.
    """
    samples_per_leaf = max(_SAMPLE_PER_LEAF, k)
    n_leaves = 2 ** max(round(math.log2(n_vectors) / 2) - 1, 0)
    sample_batch = _collect_sample(
        vectors,
        n_vectors,
        min(2 * samples_per_leaf * n_leaves, max(sample_values // width, 1)),
    )
    sample = as_matrix(sample_batch["vector"], width)
    distinct = np.unique(sample, axis=0)
    forest = RandomProjectionForest(
        distinct,
        n_trees,
        max(min(n_leaves, len(distinct) // samples_per_leaf).bit_length() - 1, 0),
        seed,
    )
    return forest, np.bincount(
        forest.leaves_of(sample).ravel(), minlength=n_trees << forest.depth
    ) / len(sample)


def _calibrate(
    forest: RandomProjectionForest,
    vectors: DataFrame,
    queries: pa.RecordBatch,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the number of leaves that `queries` must probe to reach `target_recall`, and the measured recall."""
    ground_truth = _merged(
        vectors.mapInArrow(
            partial(kernel.rerank, queries=queries, width=forest.width, k=k),
            _CANDIDATES_SCHEMA,
        ),
        k,
    )
    neighbours = {row.digest: row.vec_id for row in ground_truth.collect()}
    neighbour_ids = create_local_df(
        vectors.sparkSession, zip(set().union(*neighbours.values())), "id long"
    )
    neighbour_vectors = (
        vectors.join(broadcast(neighbour_ids), "id").dropDuplicates(["id"]).toArrow()
    )
    leaves = forest.leaves_of(
        as_matrix(neighbour_vectors["vector"].combine_chunks(), forest.width)
    )
    leaves_by_id = dict(zip(neighbour_vectors["id"].to_pylist(), leaves))

    probes_needed = []
    for digest, query in zip(
        queries["digest"].to_pylist(), as_matrix(queries["vector"], forest.width)
    ):
        leaf_ranks = np.argsort(list(forest.search(query))) + 1
        probes_needed += [
            leaf_ranks[leaves_by_id[vec_id]].min() for vec_id in neighbours[digest]
        ]
    n_leaves = max(
        int(np.quantile(probes_needed, target_recall, method="higher")), forest.trees
    )
    return n_leaves, float(np.mean(np.array(probes_needed) <= n_leaves))


def _search_forest(
    forest: RandomProjectionForest,
    cells_per_leaf: np.ndarray,
    n_leaves: int,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    def route_to_cells(df: DataFrame, n_probes: int | None) -> DataFrame:
        route = partial(
            kernel.route,
            forest=forest,
            cells_per_leaf=cells_per_leaf,
            n_leaves=n_probes,
        )
        return df.mapInArrow(route, f"{df.schema.toDDL()}, cell long").withColumn(
            "is_query", lit(bool(n_probes))
        )

    cells = route_to_cells(vectors, None).unionByName(
        route_to_cells(queries, n_leaves), allowMissingColumns=True
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "is_query")
    return _merged(
        sorted_cells.mapInArrow(
            partial(kernel.rerank_cells, width=forest.width, k=k), _CANDIDATES_SCHEMA
        ),
        k,
    )


def _merged(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("digest").sortWithinPartitions("digest")
    return by_query.mapInArrow(partial(kernel.merge_best, k=k), _CANDIDATES_SCHEMA)
