"""Summarise weighted points and initialise k-means centres from the summary.

Weighted points are 3-by-n arrays of latitude, longitude and trip count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbside.kernels.tiles import iter_point_chunks

_CANDIDATES_PER_CENTRE = 8
_MAX_ITERATIONS = 50
_POINTS_PER_BATCH = 512


def summarise_points(points: np.ndarray, size: int) -> np.ndarray:
    """Reduce the points to the weighted means of at most `size` clusters.

    Clusters with the largest sum of squared errors (SSE) are split first, so both dense areas
    and isolated outliers keep the detail that k-means needs.
    """
    coords, weights = points[:2], points[2]
    labels = np.zeros(len(weights), dtype=int)
    while True:
        cluster_weights = np.bincount(labels, weights)
        means = (
            np.array([np.bincount(labels, weights * axis) for axis in coords])
            / cluster_weights
        )
        offsets = coords - means[:, labels]
        sse = np.array([np.bincount(labels, weights * axis * axis) for axis in offsets])
        above_mean = np.where((sse[0] >= sse[1])[labels], *offsets) > 0
        split_weights = np.bincount(labels, weights * above_mean)
        splittable = np.flatnonzero(
            (split_weights > 0) & (split_weights < cluster_weights)
        )
        max_splits = min(size - len(cluster_weights), (len(cluster_weights) + 1) // 2)
        to_split = splittable[np.argsort(-sse.sum(axis=0)[splittable])[:max_splits]]
        if not to_split.size:
            return np.vstack([means, cluster_weights])
        new_labels = np.arange(len(cluster_weights))
        new_labels[to_split] = len(cluster_weights) + np.arange(len(to_split))
        labels = np.where(above_mean, new_labels[labels], labels)


def condense_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Summarise each chunk of a partition into at most `size` weighted points."""
    for points in iter_point_chunks(batches):
        yield pa.record_batch(
            list(summarise_points(points, size)), names=["lat", "lon", "n_trips"]
        )


def init_centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose `k` initial centres with greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    coords, weights = points[:2].T, points[2]

    def sample_points(sampling_weights: np.ndarray, n_samples: int) -> np.ndarray:
        return coords[
            (
                sampling_weights
                / rng.exponential(size=(n_samples, len(sampling_weights)))
            ).argmax(axis=1)
        ]

    centres = sample_points(weights, 1)
    min_sq_dist = _squared_distances(points, centres)[0]
    while len(centres) < k:
        candidates = sample_points(weights * min_sq_dist, _CANDIDATES_PER_CENTRE)
        candidate_sq_dists = np.minimum(
            min_sq_dist, _squared_distances(points, candidates)
        )
        best_idx = (candidate_sq_dists @ weights).argmin()
        centres = np.vstack([centres, candidates[best_idx]])
        min_sq_dist = candidate_sq_dists[best_idx]
    return centres


def refine_centres(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm on the summary points and return the centres and their cost on those points."""
    weights = points[2]
    for _ in range(_MAX_ITERATIONS):
        labels = _find_nearest_centres(points, centres)
        cluster_weights, *moments = (
            np.bincount(labels, weights * term, len(centres))
            for term in (1.0, points[0], points[1])
        )
        new_centres = np.where(
            cluster_weights > 0, moments / cluster_weights.clip(min=1), centres.T
        ).T
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    offsets = points[:2].T - centres[_find_nearest_centres(points, centres)]
    return centres, float(np.vecdot(offsets, offsets) @ weights)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(
        points, range(_POINTS_PER_BATCH, points.shape[1], _POINTS_PER_BATCH), axis=1
    )
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=0) for batch in batches]
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres[:, :1] - points[0]) ** 2 + (centres[:, 1:] - points[1]) ** 2
