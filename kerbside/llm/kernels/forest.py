"""A random projection forest that routes vectors and queries to leaves, with exact reranking within each leaf."""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa

from kerbside.llm.kernels.arrays import (
    columns_to_numpy,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)

_PRODUCTS_PER_BATCH = 1 << 22
_ROWS_PER_BATCH = 4096


class RandomProjectionForest:
    """A forest whose trees use one random direction per level and split each node at the sample median.

    Vectors are mapped onto a sphere by adding one coordinate. This reduces maximum inner product search to
    nearest neighbour search, as the trees preserve distance. Leaf IDs are unique across all trees.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        self.trees = trees
        self.depth = depth
        self.width = sample.shape[1]
        # Clip norms at the 99th percentile so that a few outliers do not collapse all other vectors to one point.
        self._radius = np.quantile(_norms(sample), 0.99, method="lower")
        self._directions = np.random.default_rng(seed).standard_normal(
            (trees, depth, self.width + 1)
        )
        self._directions /= np.linalg.norm(self._directions, axis=2, keepdims=True)
        points = self._on_sphere(sample).T
        self._medians = np.array(
            [_medians(directions @ points) for directions in self._directions]
        )
        self._is_full = (
            np.bincount(self.leaves_of(sample).ravel(), minlength=trees << depth)
            >= len(sample) >> depth
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf IDs of each vector, with one column per tree."""
        points = self._on_sphere(vectors)
        trees = np.arange(self.trees)
        nodes = np.ones((len(vectors), self.trees), np.int64)
        for level in range(self.depth):
            nodes = 2 * nodes + (
                points @ self._directions[:, level].T > self._medians[trees, nodes]
            )
        return nodes + ((trees - 1) << self.depth)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, ordered by the summed squared margins of the splits crossed."""
        projections = (self._directions[:, :, :-1] @ (query / _norms(query))).tolist()
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self._medians.item(tree, node)
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << self.depth)

    def first_leaves(self, query: np.ndarray, n_leaves: int) -> list[int]:
        """Return the best `n_leaves` leaves, replacing the last if needed so that one has its full share of the sample."""
        ranked_leaves = self.search(query)
        leaves = list(islice(ranked_leaves, n_leaves))
        if not self._is_full[leaves].any():
            leaves[-1] = next(leaf for leaf in ranked_leaves if self._is_full[leaf])
        return leaves

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        norms = _norms(vectors)[:, None]
        radii = np.maximum(norms, self._radius)
        return np.hstack([vectors / radii, np.sqrt(1 - (norms / radii) ** 2)])


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix, zero-padding them to `width`."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def route(
    batches: Iterable[pa.RecordBatch],
    forest: RandomProjectionForest,
    cells_per_leaf: np.ndarray,
    n_leaves: int | None,
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector to one cell of its leaf in every tree, or each query to all cells of its best `n_leaves` leaves."""
    cell_offsets = np.cumsum(cells_per_leaf) - cells_per_leaf
    chunk_size = max(
        int(
            _ROWS_PER_BATCH
            / (n_leaves * cells_per_leaf.mean() if n_leaves else forest.trees)
        ),
        1,
    )
    for rows in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = as_matrix(rows["vector"], forest.width)
        if n_leaves:
            leaves = np.array(
                [forest.first_leaves(query, n_leaves) for query in vectors]
            )
            n_copies = cells_per_leaf[leaves].sum(axis=1)
            cells = concat_ranges(
                cell_offsets[leaves].ravel(), cells_per_leaf[leaves].ravel()
            )
        else:
            leaves = forest.leaves_of(vectors)
            n_copies = forest.trees
            cells = (
                cell_offsets[leaves]
                + rows["digest"].to_numpy()[:, None] % cells_per_leaf[leaves]
            ).ravel()
        yield rows.take(np.repeat(np.arange(len(rows)), n_copies)).append_column(
            "cell", pa.array(cells)
        )


def rerank_cells(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's vectors and rerank them for its queries. Rows must be sorted by cell, vectors before queries."""
    current_cell, buffered_vectors = None, []
    for batch in batches:
        cells, is_query = columns_to_numpy(batch, "cell", "is_query")
        for start, length in zip(*find_runs(cells, is_query)):
            rows = batch.slice(start, length)
            if cells[start] != current_cell:
                current_cell, buffered_vectors = cells[start], []
            if not is_query[start]:
                buffered_vectors.append(rows)
            elif buffered_vectors:
                yield from rerank([pa.concat_batches(buffered_vectors)], rows, width, k)


def rerank(
    batches: Iterable[pa.RecordBatch], queries: pa.RecordBatch, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top `k` vectors by inner product within each batch.

    Candidates are selected by matrix multiplication. Its rounding error depends on a vector's position in
    the matrix, so candidates are rescored pairwise to give each pair the same score in every cell.
    """
    digests = queries["digest"].to_numpy()
    query_vectors = as_matrix(queries["vector"], width)
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        vectors = as_matrix(batch["vector"], width)
        tolerances = 1e-12 * np.abs(vectors).max() * np.abs(query_vectors).sum(axis=1)
        chunk_size = max(_PRODUCTS_PER_BATCH // vectors.size, 1)
        kth = max(len(ids) - k, 0)
        for start in range(0, len(query_vectors), chunk_size):
            products = query_vectors[start : start + chunk_size] @ vectors.T
            thresholds = (
                np.partition(products, kth, axis=1)[:, kth]
                - tolerances[start : start + chunk_size]
            )
            query_idx, vector_idx = np.nonzero(~(products < thresholds[:, None]))
            scores = np.einsum(
                "ij,ij->i", query_vectors[start + query_idx], vectors[vector_idx]
            )
            yield _select_top_k(digests[start + query_idx], ids[vector_idx], scores, k)


def merge_best(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial results into its overall top `k`. Rows must be sorted by query digest."""
    for batch in rebatch_by_key(batches, ["digest"], _ROWS_PER_BATCH):
        digests = np.repeat(
            batch["digest"].to_numpy(), batch["vec_id"].value_lengths().to_numpy()
        )
        yield _select_top_k(
            digests,
            batch["vec_id"].flatten().to_numpy(),
            batch["score"].flatten().to_numpy(),
            k,
        )


def _select_top_k(
    digests: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate the candidates and return the top `k` IDs and scores for each query."""
    order = np.lexsort((ids, -scores, digests))
    order = order[find_runs(digests[order], ids[order], scores[order])[0]]
    starts, lengths = find_runs(digests[order])
    top_k_idx = order[concat_ranges(starts, np.minimum(lengths, k))]
    offsets = np.append(0, np.cumsum(np.minimum(lengths, k))).astype(np.int32)
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[top_k_idx]) for values in (ids, scores)
    ]
    return pa.record_batch(
        [pa.array(digests[order[starts]]), *list_columns], ["digest", "vec_id", "score"]
    )


def _medians(projections: np.ndarray) -> np.ndarray:
    """Return the split median of each internal node in heap order: the root is 1 and node n has children 2n and 2n + 1."""
    n_samples = projections.shape[1]
    order = np.arange(n_samples)
    medians = [np.zeros(1)]
    for level, values in enumerate(projections):
        bounds = np.arange(2 ** (level + 1) + 1) * n_samples >> (level + 1)
        # Projections lie in [-1, 1], so a per-node offset lets a single sort order the points within every node.
        order = order[
            np.argsort(
                4 * np.repeat(np.arange(2**level), np.diff(bounds[::2])) + values[order]
            )
        ]
        medians.append(
            (values[order[bounds[1::2] - 1]] + values[order[bounds[1::2]]]) / 2
        )
    return np.concatenate(medians)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=-1)
    return max_abs * np.linalg.norm(vectors / max_abs[..., None], axis=-1)
