"""Search for a low-cost zone map by running k-means with multiple initialisations."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kerbside.operators.kmeans import (
    DEFAULT_ITERATIONS,
    DEFAULT_NUM_ZONES,
    ClusterAssignment,
    PointSet,
    point_set,
    run_kmeans,
)
from kerbside.operators.seeding import (
    select_first_seeds,
    sample_random_seeds,
    select_spread_seeds,
)
from kerbside.operators.zone_map import ZoneMap

_SPREAD_STARTS = 2


class ZoneSearchResult(NamedTuple):
    """The lowest-cost clustering found, and the final cost of each named initialisation."""

    best: ClusterAssignment
    cost_by_start: dict[str, float]


def search_zones(
    pickups_df: DataFrame,
    k: int = DEFAULT_NUM_ZONES,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = 0,
) -> ZoneSearchResult:
    """Fit exactly `k` zones from first-row, random and spread seeds, and keep the lowest-cost fit.

    The standard fit is also seeded with the first rows, so the result is never worse than that fit.
    No zone is empty unless there are fewer than `k` distinct points.
    """
    initial_maps = {
        "first rows": select_first_seeds(pickups_df, k),
        "random rows": ZoneMap.from_table(sample_random_seeds(pickups_df, k, seed)),
    }
    spread_maps = select_spread_seeds(pickups_df, k, seed=seed)[:_SPREAD_STARTS]
    initial_maps |= {
        f"spread seeds {i}": zones for i, zones in enumerate(spread_maps, start=1)
    }
    padded_maps = [
        ZoneMap.numbered(np.resize(zones.centres, (k, 2)))
        for zones in initial_maps.values()
    ]
    with point_set(pickups_df) as points:
        fits = run_kmeans(points, padded_maps, iterations)
        best_fit = reseed_empty_zones(
            min(fits, key=lambda fit: fit.cost), pickups_df, points
        )
    return ZoneSearchResult(
        best_fit, {name: fit.cost for name, fit in zip(initial_maps, fits)}
    )


def fit_approx_zones(
    pickups_df: DataFrame, k: int = DEFAULT_NUM_ZONES, seed: int = 0
) -> ZoneMap:
    """Fit exactly `k` zones on a summary of all pickups, without iterating over the full dataset.

    One run uses the standard fit's initialisation, which keeps the result close to that fit even
    when its initialisation is unusually good.
    """
    return select_spread_seeds(
        pickups_df, k, seed=seed, first_start=select_first_seeds(pickups_df, k)
    )[0]


def reseed_empty_zones(
    assignment: ClusterAssignment, pickups_df: DataFrame, points: PointSet
) -> ClusterAssignment:
    """Reseed empty zones at the points farthest from their assigned centres. This never increases the cost."""
    while (empty_indices := np.flatnonzero(assignment.n_trips == 0)).size:
        candidates_df = assignment.zones.label(
            pickups_df.select("lat", "lon").distinct()
        ).filter(col("distance") > 0)
        farthest_points = candidates_df.orderBy(desc("distance"), "lat", "lon").take(
            len(empty_indices)
        )
        if not farthest_points:
            break
        centres = assignment.zones.centres.copy()
        centres[empty_indices[: len(farthest_points)]] = [
            (row.lat, row.lon) for row in farthest_points
        ]
        (assignment,) = points.assign([ZoneMap(assignment.zones.ids, centres)])
    return assignment
