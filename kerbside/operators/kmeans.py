"""Zone clustering with k-means (Lloyd's algorithm).

MLlib's DataFrame k-means does not accept initial centres, which warm starts and reproducible fits need.
This implementation shuffles the pickups once to aggregate them into distinct weighted points. Each
iteration is then one narrow pass over the cached points that returns only per-zone sums.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, posexplode

from kerbside.kernels import tiles
from kerbside.operators.seeding import select_first_seeds
from kerbside.operators.zone_map import ZoneMap
from kerbside.session import NARROW_ROW_ARROW_CONF, default_settings
from kerbside.sources.scratch import cached, checkpointed

DEFAULT_NUM_ZONES = 80
DEFAULT_ITERATIONS = 30
# Maximum number of partial sums, across all tasks, to collect to the driver without aggregating them first.
MAX_DIRECT_SUMS = 500_000


@dataclass(frozen=True, eq=False)
class ClusterAssignment:
    """Per-zone aggregates from one assignment pass. `sums` has one row of `tiles.SUM_COLUMNS` per zone."""

    zones: ZoneMap
    sums: np.ndarray

    def _sum(self, name: str) -> np.ndarray:
        return self.sums[:, tiles.SUM_COLUMNS.index(name)]

    @property
    def n_trips(self) -> np.ndarray:
        return self._sum("n_trips").astype(np.int64)

    @property
    def n_occupied(self) -> int:
        return int(np.count_nonzero(self.n_trips))

    @property
    def n_changed(self) -> int:
        return int(self._sum("n_changed").sum())

    @property
    def cost(self) -> float:
        """The sum of squared distances from the trips to their centres."""
        return float(self._sum("cost").sum())

    def moved(self) -> ZoneMap:
        """Return a zone map with each centre updated to the mean of its assigned trips.

        A zero-cost zone is either empty or has all its trips at its centre, so its centre is unchanged.
        """
        means = np.array([self._sum("lat"), self._sum("lon")]) / np.maximum(
            self.n_trips, 1
        )
        return ZoneMap(
            self.zones.ids,
            np.where(self._sum("cost") == 0, self.zones.centres.T, means).T,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per zone with `zone_id`, `lat`, `lon`, `n_trips` and `cost`."""
        return self.zones.to_table(spark, n_trips=self.n_trips, cost=self._sum("cost"))


@dataclass(frozen=True, eq=False)
class KMeansResult(ClusterAssignment):
    """Fitted centres, with assignments recomputed after the final centre update."""

    iterations: int
    converged: bool


class PointSet:
    """Weighted points to assign to zones, stored as `lat`, `lon` and `n_trips` rows or as packed tiles."""

    def __init__(self, df: DataFrame):
        self._is_packed = df.columns == ["tile"]
        self._rows = df if self._is_packed else df.select("lat", "lon", "n_trips")
        self._n_tasks = df.rdd.getNumPartitions()

    def assign(
        self, maps: Sequence[ZoneMap], previous: ZoneMap | None = None
    ) -> list[ClusterAssignment]:
        """Assign points to zones for every map in one pass, counting reassignments relative to `previous`."""
        sum_partition = partial(
            tiles.sum_by_zone,
            is_packed=self._is_packed,
            maps=[zones.centres for zones in maps],
            previous=None if previous is None else previous.centres,
        )
        ends = np.cumsum([len(zones) for zones in maps])
        sums = self._add_up(
            self._rows.mapInArrow(sum_partition, "sums array<double>"),
            ends[-1] * len(tiles.SUM_COLUMNS),
        )
        return [
            ClusterAssignment(*pair)
            for pair in zip(maps, np.split(sums.reshape(ends[-1], -1), ends[:-1]))
        ]

    def _add_up(self, partial_sums_df: DataFrame, size: int) -> np.ndarray:
        """Aggregate the partial sums on the driver if they are small enough, otherwise with a shuffle."""
        sums = np.zeros(size)
        if self._n_tasks * size <= MAX_DIRECT_SUMS:
            for row in partial_sums_df.collect():
                sums += row.sums
        else:
            for position, value in (
                partial_sums_df.select(posexplode("sums"))
                .groupBy("pos")
                .sum("col")
                .collect()
            ):
                sums[position] = value
        return sums


def count_trips_by_point(pickups: DataFrame) -> DataFrame:
    """Count trips per distinct point. Map-side aggregation collapses hot keys such as taxi ranks before the shuffle."""
    return pickups.groupBy("lat", "lon").agg(count("*").alias("n_trips"))


@contextmanager
def point_set(pickups: DataFrame) -> Iterator[PointSet]:
    """Pack pickups into cached tiles for repeated passes. The checkpoint allows recovery from executor loss."""
    with default_settings(pickups.sparkSession, NARROW_ROW_ARROW_CONF):
        tiles_df = checkpointed(
            count_trips_by_point(pickups).mapInArrow(tiles.pack, "tile binary")
        )
    with cached(tiles_df):
        yield PointSet(tiles_df)


def run_kmeans(
    points: PointSet,
    initial_maps: Sequence[ZoneMap],
    iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = 0.0,
) -> list[KMeansResult]:
    """Run k-means from each initial zone map. The fits are independent but share each pass over the points.

    A fit stops early once no centre moves farther than `tolerance`. With the default of zero this
    is a fixed point, so the result is the same as running all iterations.
    """
    fits = [
        KMeansResult(assignment.zones, assignment.sums, 0, False)
        for assignment in points.assign(initial_maps)
    ]
    for iteration in range(1, iterations + 1):
        active_indexes = [index for index, fit in enumerate(fits) if not fit.converged]
        if not active_indexes:
            break
        for index, assignment in zip(
            active_indexes,
            points.assign([fits[index].moved() for index in active_indexes]),
        ):
            converged = fits[index].zones.longest_shift(assignment.zones) <= tolerance
            fits[index] = KMeansResult(
                assignment.zones, assignment.sums, iteration, converged
            )
    return fits


def fit_zones(
    pickups: DataFrame, k: int = DEFAULT_NUM_ZONES, iterations: int = DEFAULT_ITERATIONS
) -> KMeansResult:
    """Fit zones with up to `iterations` k-means iterations, using the first `k` pickups as initial centres."""
    initial_map = select_first_seeds(pickups, k)
    with point_set(pickups) as points:
        return run_kmeans(points, [initial_map], iterations)[0]
