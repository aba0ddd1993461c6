"""Bounding-box pruning of candidate centres. Points and centres are rows of (lat, lon)."""

import numpy as np

# A centre is pruned only by a margin well above rounding error, so pruning never affects ties.
_RELATIVE_MARGIN = 1e-12


def contenders(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray, depth: int = 1
) -> np.ndarray:
    """Return a boxes-by-centres mask that includes the `depth` nearest centres of every point in a box.

    A centre is pruned if `depth` others are nearer throughout the box (Kanungo et al. 2002).
    The difference of two squared distances is linear, so checking the box's bounds is enough.
    """
    lat_sq_dists, lon_sq_dists = (
        [(bound[:, axis, None] - centres[:, axis]) ** 2 for bound in (low, high)]
        for axis in (0, 1)
    )
    tolerance = (
        _RELATIVE_MARGIN * (np.maximum(*lat_sq_dists) + np.maximum(*lon_sq_dists))
        + np.finfo(float).tiny
    )
    box_idx = np.arange(len(low))

    def min_margin(sq_dists: list[np.ndarray], centre_idx: np.ndarray) -> np.ndarray:
        return np.minimum(
            *(sq_dist - sq_dist[box_idx, centre_idx, None] for sq_dist in sq_dists)
        )

    is_candidate = np.ones(tolerance.shape, dtype=bool)
    for corner_sq_dist in (
        lat_sq + lon_sq for lat_sq in lat_sq_dists for lon_sq in lon_sq_dists
    ):
        nearest = (
            [corner_sq_dist.argmin(axis=1)]
            if depth == 1
            else corner_sq_dist.argsort(axis=1).T[:depth]
        )
        is_candidate &= ~np.all(
            [
                min_margin(lat_sq_dists, centre_idx)
                + min_margin(lon_sq_dists, centre_idx)
                > tolerance
                for centre_idx in nearest
            ],
            axis=0,
        )
    return is_candidate


def within_reach(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return a boxes-by-centres mask of the centres within `radius` of each box."""
    offset = centres - np.clip(centres, low[:, None], high[:, None])
    return np.hypot(offset[..., 0], offset[..., 1]) <= radius * (1 + _RELATIVE_MARGIN)
