"""Brute-force reference implementations used to verify the library's results."""

import numpy as np

from kerbside.plans.common_sql import (
    FEED_PICKUPS_CTE,
    RECORDED_PICKUPS_CTE,
    examples,
    build_query,
)
from tests.support.compare import sql_rows


def pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(((np.asarray(points)[:, None] - centres) ** 2).sum(axis=2))


def lloyd_step(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration and return the updated centres and cluster sizes."""
    labels = pairwise_distances(points, centres).argmin(axis=1)
    updated = [
        points[labels == i].mean(axis=0) if i in labels else centre
        for i, centre in enumerate(centres)
    ]
    return np.array(updated), np.bincount(labels, minlength=len(centres))


def fit_reference_kmeans(
    points: np.ndarray, k: int = 80, iterations: int = 30
) -> np.ndarray:
    centres = points[:k]
    for _ in range(iterations):
        centres, _ = lloyd_step(points, centres)
    return centres


def cost(points: np.ndarray, centres: np.ndarray) -> float:
    return float((pairwise_distances(points, centres).min(axis=1) ** 2).sum())


def load_recorded_points(data_dir: str) -> np.ndarray:
    return np.array(
        sql_rows(
            data_dir,
            build_query(
                RECORDED_PICKUPS_CTE, "SELECT lat, lon FROM recorded ORDER BY trip_id"
            ),
        )
    )


def compute_daily_zones(data_dir: str) -> list[tuple]:
    """Return each day's zones after one k-means iteration on the pickups received that day."""
    initial_zones = sql_rows(
        data_dir, "SELECT zone_id, lat, lon FROM zone_centroids ORDER BY zone_id"
    )
    daily_points_sql = "SELECT received_at::DATE AS day, list([lat, lon]) FROM feed GROUP BY day ORDER BY day"
    rows, centres = [], np.array([zone[1:] for zone in initial_zones])
    for day, points in sql_rows(
        data_dir, build_query(FEED_PICKUPS_CTE, daily_points_sql)
    ):
        centres, counts = lloyd_step(np.array(points), centres)
        rows += [
            (day, zone[0], n, *centre)
            for zone, n, centre in zip(initial_zones, counts.tolist(), centres.tolist())
        ]
    return rows


def load_labelled_rows(data_dir: str, table: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the features (lon, lat, hours) and surcharges for a table's complete rows."""
    rows = sql_rows(
        data_dir,
        build_query(
            examples("rows", table),
            "SELECT lon, lat, time_in_hours, surcharge FROM rows",
        ),
    )
    matrix = np.array(rows).reshape(-1, 4)
    return matrix[:, :3], matrix[:, 3]


def mean_loss(
    features: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    penalty: float = 0.0,
) -> float:
    losses = np.logaddexp(0, np.where(is_positive, -1, 1) * (features @ weights))
    return float(losses.mean() + penalty / 2 * np.dot(weights, weights))


def compute_min_loss(
    features: np.ndarray, is_positive: np.ndarray, penalty: float = 0.0
) -> float:
    """Return the minimum logistic loss, including any L2 penalty.

    Uses iteratively reweighted least squares with an exhaustive line search, run well past convergence.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * p * (1 - p)) @ features / len(p) + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.lstsq(
            hessian, (p - is_positive) @ features / len(p) + penalty * weights
        )[0]
        candidates = [weights] + [weights - step / 2**halvings for halvings in range(8)]
        weights = min(
            candidates,
            key=lambda candidate: mean_loss(features, is_positive, candidate, penalty),
        )
    return mean_loss(features, is_positive, weights, penalty)


def assert_near_optimal(
    reported_loss: float,
    features: np.ndarray,
    is_positive: np.ndarray,
    weights: list[float],
    penalty: float = 0.0,
) -> None:
    """Assert that the reported loss matches the weights and is within 0.1% of the optimum (or at most 1e-4)."""
    assert np.isclose(
        reported_loss,
        mean_loss(features, is_positive, np.array(weights), penalty),
        rtol=1e-8,
        atol=1e-12,
    )
    assert reported_loss <= max(
        1.001 * compute_min_loss(features, is_positive, penalty), 1e-4
    )
