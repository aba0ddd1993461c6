"""Zone centres and nearest-zone assignment for pickups."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from kerbside.errors import ModelError
from kerbside.functions.geometry import distance_to, has_finite_coordinates
from kerbside.functions.numeric import (
    ColumnOrName,
    nested_literal,
    with_pushdown_barrier,
)
from kerbside.kernels.boxes import contenders, within_reach
from kerbside.limits import MAX_ZONES
from kerbside.operators.zone_grid import find_candidate_centres
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.tables import collect_bounded

_TYPICAL_CANDIDATE_COUNT = 4


@dataclass(frozen=True, eq=False)
class ZoneMap:
    """Ascending zone `ids` and their `centres`, as rows of (lat, lon).

    A pickup is assigned to the nearest centre by Euclidean distance in degrees. Ties go to the lowest id.
    """

    ids: np.ndarray
    centres: np.ndarray

    def __post_init__(self):
        if not len(self.ids):
            raise ModelError("a zone map needs at least one zone")
        if not (self.ids[1:] > self.ids[:-1]).all():
            raise ModelError("zone ids must be unique and ascending")
        if not np.isfinite(self.centres).all():
            raise ModelError("zone centres must be finite")

    def __len__(self) -> int:
        return len(self.ids)

    def __eq__(self, other: object) -> bool:
        same_ids = isinstance(other, ZoneMap) and np.array_equal(self.ids, other.ids)
        return same_ids and np.array_equal(self.centres, other.centres)

    @classmethod
    def numbered(cls, centres: Sequence[Sequence[float]]) -> "ZoneMap":
        """Build a map from (lat, lon) points, with sequential zone ids starting at 1."""
        return cls(np.arange(1, len(centres) + 1), np.array(centres, dtype=float))

    @classmethod
    def from_table(cls, df: DataFrame) -> "ZoneMap":
        """Build a map from unordered rows of `zone_id`, `lat` and `lon`. Raises `ModelError` above `MAX_ZONES` rows."""
        rows = sorted(collect_bounded(df.select("zone_id", "lat", "lon"), MAX_ZONES))
        return cls(
            np.array([row[0] for row in rows]),
            np.array([row[1:] for row in rows], dtype=float),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZoneMap":
        """Read a map written by `save`."""
        return cls.from_table(
            spark.read.schema(TABLE_SCHEMAS["zone_centroids"]).parquet(path)
        )

    @classmethod
    def from_record(cls, record: dict) -> "ZoneMap":
        return cls(np.array(record["ids"]), np.array(record["centres"], dtype=float))

    def to_record(self) -> dict:
        """Convert the map to a JSON-serializable dict without losing precision."""
        return {"ids": self.ids.tolist(), "centres": self.centres.tolist()}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the map to a new directory as Parquet. Never overwrites an existing map."""
        self.to_table(spark).coalesce(1).write.parquet(path)

    def to_table(self, spark: SparkSession, **extra_columns: np.ndarray) -> DataFrame:
        """Return one row per zone with `zone_id`, `lat`, `lon` and any extra columns."""
        lat, lon = self.centres.T
        return spark.createDataFrame(
            pa.table({"zone_id": self.ids, "lat": lat, "lon": lon, **extra_columns})
        )

    def each_id(self) -> Column:
        """Return a `zone_id` column that explodes each row into one row per zone."""
        return explode(self._literals["zone_id"]).alias("zone_id")

    def with_empty_zones(self, stats_df: DataFrame, *count_cols: str) -> DataFrame:
        """Add a row for each zone missing from `stats_df`, filling `count_cols` with zero."""
        zone_ids_df = self.to_table(stats_df.sparkSession).select("zone_id")
        return zone_ids_df.join(broadcast(stats_df), "zone_id", "left").fillna(
            0, list(count_cols)
        )

    def longest_shift(self, other: "ZoneMap") -> float:
        """Return the maximum distance between corresponding centres in this map and `other`."""
        return float(np.hypot(*(other.centres - self.centres).T).max())

    def label(self, trips_df: DataFrame, keep_unplaced: bool = False) -> DataFrame:
        """Add each trip's `zone_id` and its `distance` to that zone's centre, without a shuffle.

        Trips without finite coordinates are dropped, or kept with nulls if `keep_unplaced` is set.
        """
        candidates = col("_candidates")
        distances = col("_distances")
        # Spark interprets lambdas instead of using codegen, so unroll the typical number of candidates.
        unrolled = array(
            *(
                self._distance(get(candidates, i))
                for i in range(_TYPICAL_CANDIDATE_COUNT)
            )
        )
        fallback = when(
            size(candidates) > _TYPICAL_CANDIDATE_COUNT,
            transform(candidates, self._distance),
        )
        # Most rows have a single candidate, which is selected without comparing distances.
        nearest_idx = get(
            candidates,
            coalesce(array_position(distances, array_min(distances)) - 1, lit(0)),
        )
        if keep_unplaced:
            nearest_idx = when(has_finite_coordinates(), nearest_idx)
        else:
            trips_df = trips_df.filter(has_finite_coordinates())
        return (
            trips_df.withColumn("_candidates", self._nearest_candidates)
            .withColumn("_distances", fallback.when(size(candidates) > 1, unrolled))
            .withColumn("_nearest", with_pushdown_barrier(nearest_idx))
            .withColumns(
                {
                    "zone_id": self.id_at("_nearest"),
                    "distance": self._distance("_nearest"),
                }
            )
            .drop("_candidates", "_distances", "_nearest")
        )

    def label_with_runner_up(self, trips_df: DataFrame) -> DataFrame:
        """Like `label`, but also add the second-nearest zone as `runner_up_id` and `runner_up_distance`."""
        candidates = find_candidate_centres(
            self.centres, partial(contenders, centres=self.centres, depth=2)
        )
        nearest = get("_zones", 0)
        runner_up = get("_zones", 1)
        label_cols = {
            "zone_id": self.id_at(nearest["position"]),
            "distance": nearest["distance"],
            "runner_up_id": self.id_at(runner_up["position"]),
            "runner_up_distance": runner_up["distance"],
        }
        distances_df = self._measure(trips_df, candidates, "_zones")
        return (
            distances_df.withColumn("_zones", sort_array("_zones"))
            .withColumns(label_cols)
            .drop("_zones")
        )

    def with_zones_in_reach(self, df: DataFrame, radius: float) -> DataFrame:
        """Add `in_reach`, an array with the `distance` and index (`position`) of each centre at most `radius` away."""
        candidates = find_candidate_centres(
            self.centres, partial(within_reach, centres=self.centres, radius=radius)
        )
        zones_in_radius = F.filter("in_reach", lambda zone: zone["distance"] <= radius)
        return self._measure(df, candidates, "in_reach").withColumn(
            "in_reach", zones_in_radius
        )

    def id_at(self, index: ColumnOrName) -> Column:
        """Return the zone id at a zero-based index in this map."""
        return get(self._literals["zone_id"], index)

    @cached_property
    def _nearest_candidates(self) -> Column:
        # Deduplicate centres: a busy taxi rank can have dozens of identical ones, and ties always go to the first.
        _, first_indices = np.unique(self.centres, axis=0, return_index=True)
        is_first = np.isin(np.arange(len(self)), first_indices)
        return find_candidate_centres(
            self.centres,
            lambda low, high: contenders(low, high, self.centres) & is_first,
        )

    @cached_property
    def _literals(self) -> dict[str, Column]:
        lat, lon = (
            nested_literal(axis.tolist(), "array<double>") for axis in self.centres.T
        )
        return {
            "zone_id": nested_literal(self.ids.tolist(), "array<bigint>"),
            "lat": lat,
            "lon": lon,
        }

    def _distance(self, index: ColumnOrName) -> Column:
        return distance_to(
            get(self._literals["lat"], index), get(self._literals["lon"], index)
        )

    def _measure(self, df: DataFrame, candidates: Column, output_col: str) -> DataFrame:
        """Keep rows with finite coordinates and store each candidate's distance and index in `output_col`."""
        pairs = arrays_zip(
            transform(output_col, self._distance).alias("distance"),
            col(output_col).alias("position"),
        )
        return (
            df.filter(has_finite_coordinates())
            .withColumn(output_col, candidates)
            .withColumn(output_col, pairs)
        )
