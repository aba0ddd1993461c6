"""Centre initialisation strategies for k-means zone clustering."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from kerbside.errors import InputError, ModelError
from kerbside.kernels.summary import (
    summarise_points,
    condense_batches,
    init_centres,
    refine_centres,
)
from kerbside.kernels.tiles import CHUNK_POINTS
from kerbside.limits import MAX_ZONES
from kerbside.operators.zone_map import ZoneMap
from kerbside.session import NARROW_ROW_ARROW_CONF, default_settings
from kerbside.sources.scratch import checkpointed
from kerbside.sources.tables import create_local_df

SUMMARY_POINTS_PER_ZONE = 48
_SUMMARIES_PER_TASK = 8


def select_first_seeds(pickups: DataFrame, k: int) -> ZoneMap:
    """Initialise zones 1 to `k` from the pickups with the lowest trip ids.

    Duplicate points are kept. With fewer than `k` trips, fewer zones are returned.
    """
    first_rows = _take_ordered(pickups, k, col("trip_id"))
    _require_trips(len(first_rows))
    return ZoneMap.numbered([(row.lat, row.lon) for row in first_rows])


def sample_random_seeds(pickups: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample `k` pickups uniformly without replacement, returning `zone_id`, `trip_id`, `lat` and `lon`.

    The sample depends only on the seed and the trip ids, not on partitioning or row order.
    """
    sampled_rows = _take_ordered(
        pickups, k, xxhash64(lit(seed).cast("bigint"), "trip_id"), col("trip_id")
    )
    seed_rows = ((zone_id, *row) for zone_id, row in enumerate(sampled_rows, start=1))
    return create_local_df(
        pickups.sparkSession,
        seed_rows,
        "zone_id bigint, trip_id bigint, lat double, lon double",
    )


def select_spread_seeds(
    pickups: DataFrame,
    k: int,
    attempts: int = 8,
    seed: int = 0,
    first_start: ZoneMap | None = None,
    points_per_zone: int = SUMMARY_POINTS_PER_ZONE,
) -> list[ZoneMap]:
    """Cluster a summary of all pickups into maps of exactly `k` well-spread zones, sorted by ascending cost.

    The summary has `points_per_zone` weighted points per zone. It is built from the exact coordinates
    and allocates its points where the sum of squared deviations is largest, regardless of scale.
    Each attempt runs as a task that clusters the summary from its own random initialisation. The
    first attempt uses `first_start` instead, if provided.
    """
    _check_zone_count(pickups, k)
    size = k * points_per_zone
    presets = {} if first_start is None else {0: np.resize(first_start.centres, (k, 2))}

    def run_attempt(key: tuple, summary: pa.Table) -> pa.Table:
        points = summarise_points(
            np.array([summary[name].to_numpy() for name in ("lat", "lon", "n_trips")]),
            size,
        )
        index = key[0].as_py()
        initial = (
            presets[index]
            if index in presets
            else init_centres(points, k, np.random.default_rng([seed, index]))
        )
        centres, cost = refine_centres(points, initial)
        return pa.table({"cost": [cost], "centres": [centres.tolist()]})

    replicated_df = _build_weighted_summary(pickups, size).withColumn(
        "attempt", explode(sequence(lit(0), lit(attempts - 1)))
    )
    by_attempt = replicated_df.repartitionById(attempts, "attempt").groupBy("attempt")
    results = by_attempt.applyInArrow(
        run_attempt, "cost double, centres array<array<double>>"
    ).collect()
    return [ZoneMap.numbered(row.centres) for row in sorted(results)]


def _build_weighted_summary(pickups: DataFrame, size: int) -> DataFrame:
    """Tree-reduce all pickups to at most a small multiple of `size` weighted points."""

    def summarise_partitions(points_df: DataFrame) -> tuple[DataFrame, int]:
        summarise = partial(condense_batches, size=size)
        with default_settings(points_df.sparkSession, NARROW_ROW_ARROW_CONF):
            points_df = checkpointed(
                points_df.mapInArrow(
                    summarise, "lat double, lon double, n_trips double"
                )
            )
        return points_df, points_df.count()

    summary_df, count = summarise_partitions(pickups.groupBy("lat", "lon").count())
    _require_trips(count)
    while count > _SUMMARIES_PER_TASK * size:
        summary_df, count = summarise_partitions(
            summary_df.repartition(math.ceil(count / CHUNK_POINTS), "lat", "lon")
        )
    return summary_df


def _take_ordered(pickups: DataFrame, k: int, *sort_cols: Column) -> list[Row]:
    _check_zone_count(pickups, k)
    return pickups.select("trip_id", "lat", "lon").orderBy(*sort_cols).take(k)


def _check_zone_count(pickups: DataFrame, k: int) -> None:
    if k < 1:
        raise ModelError(f"there must be at least one zone, not {k}")
    MAX_ZONES.check(pickups.sparkSession, k)


def _require_trips(count: int) -> None:
    if not count:
        raise InputError(
            "no usable trip remains: none has both a pickup time and a finite position"
        )
