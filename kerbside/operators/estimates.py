"""Approximate aggregations with known error bounds, for queries that would otherwise shuffle every pickup."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from kerbside.functions.clock import SLOTS
from kerbside.functions.numeric import nested_literal, ratio
from kerbside.operators.kmeans import count_trips_by_point
from kerbside.operators.zone_map import ZoneMap
from kerbside.session import default_settings
from kerbside.sources.scratch import checkpointed
from kerbside.sources.tables import create_local_df

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# By default, Spark falls back to sort-based aggregation at 128 sketches per task.
# 8192 sketches use at most 128 MB and cover 680 zones.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}
_BUCKETS = 4096
_MISS_PROBABILITY = 1e-6


def compute_radius_percentiles(
    zoned_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of the pickup-to-centre distance for each non-empty zone."""
    radii = percentile_approx(
        "distance", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    zone_stats_df = zoned_df.groupBy("zone_id").agg(
        count("*").alias("n_trips"), radii.alias("radii")
    )
    radius_by_percentile = map_from_arrays(
        nested_literal(list(percentiles), "array<int>"), "radii"
    )
    exploded_df = zone_stats_df.select(
        "*", explode(radius_by_percentile).alias("percentile", "radius")
    )
    return exploded_df.select("zone_id", "percentile", "n_trips", "radius")


def estimate_distinct_points(zoned_df: DataFrame) -> DataFrame:
    """Return the exact trip count and a HyperLogLog estimate of distinct points per zone and time slot."""
    n_trips = count("*")
    n_points = hll_sketch_estimate(hll_sketch_agg("point", _SKETCH_BITS))
    grouped = zoned_df.withColumn("point", xxhash64("lat", "lon")).groupBy(
        "zone_id", "time_slot"
    )
    with default_settings(zoned_df.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpointed(
            grouped.agg(
                n_trips.alias("n_trips"), least(n_points, n_trips).alias("n_points")
            )
        )


def find_frequent_points(pickups: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the points that account for at least `min_share` of all pickups, with their exact `n_trips`.

    Uses the PCY algorithm (Park, Chen and Yu 1995). The first pass counts pickups per hash bucket. A frequent
    point must be in a frequent bucket, so the second pass filters out all other buckets before the shuffle.
    """
    bucket = pmod(xxhash64("lat", "lon"), _BUCKETS)
    bucket_counts = dict(pickups.groupBy(bucket).count().collect())
    min_count = math.ceil(Fraction(str(min_share)) * sum(bucket_counts.values()))
    candidates_df = pickups.filter(
        bucket.isin(
            [bucket_id for bucket_id, n in bucket_counts.items() if n >= min_count]
        )
    )
    return count_trips_by_point(candidates_df).filter(col("n_trips") >= min_count)


def estimate_zone_shares(
    pickups: DataFrame, zones: ZoneMap, max_error: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate each zone's share of pickups per time slot from a stratified sample with a fixed target size.

    By Hoeffding's inequality, all shares are within `max_error` with probability at least 1 - 1e-6.
    Slots with fewer trips than the sample size are counted exactly.
    """
    sample_size = math.log(2 * len(zones) * len(SLOTS) / _MISS_PROBABILITY) / (
        2 * max_error**2
    )
    slots_df = create_local_df(
        pickups.sparkSession,
        pickups.groupBy("time_slot").count().collect(),
        "time_slot int, n_slot_trips bigint",
    )
    unit_hash = xxhash64(lit(seed), "trip_id") / 2.0**64 + 0.5
    sample_df = pickups.join(broadcast(slots_df), "time_slot").filter(
        unit_hash <= sample_size / col("n_slot_trips")
    )
    counts_df = (
        zones.label(sample_df)
        .groupBy("time_slot", "zone_id")
        .agg(count("*").alias("n_drawn"))
    )
    slot_zones_df = slots_df.select("*", zones.each_id()).join(
        broadcast(counts_df), ["time_slot", "zone_id"], "left"
    )
    share = ratio("n_drawn", F.sum("n_drawn").over(Window.partitionBy("time_slot")))
    return (
        slot_zones_df.fillna(0, ["n_drawn"]).withColumn("share", share).drop("n_drawn")
    )
