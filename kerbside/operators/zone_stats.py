"""Clustering quality metrics for a zone map. `zoned_df` holds pickups labelled by `ZoneMap.label`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    min_by,
    struct,
    when,
)

from kerbside.functions.clock import weekday_name
from kerbside.functions.geometry import distance_to
from kerbside.functions.numeric import ratio
from kerbside.operators.selection import find_nth_smallest_by_group
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.scratch import cached
from kerbside.sources.tables import create_local_df

OUTLIER_FACTOR = 3.0


def filter_trips_by_zone(
    zoned_df: DataFrame,
    zone_ids: list[int],
    time_slot: int | None = None,
    weekday: str | None = None,
) -> DataFrame:
    """Filter trips to the given zones, and optionally by time slot, weekday or both."""
    if time_slot is not None:
        zoned_df = zoned_df.filter(col("time_slot") == time_slot)
    if weekday is not None:
        zoned_df = zoned_df.filter(weekday_name("day_no") == weekday)
    return zoned_df.filter(col("zone_id").isin(zone_ids))


def compute_zone_extents(zoned_df: DataFrame) -> DataFrame:
    """Return the trip count and pickup bounding box of each non-empty zone."""
    return zoned_df.groupBy("zone_id").agg(
        count("*").alias("n_trips"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def compute_zone_means(pickups_df: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each zone's centre and the mean coordinates of its pickups.

    Columns: `zone_id`, `lat`, `lon`, `n_trips`, `mean_lat`, `mean_lon`, `shift` (distance from centre
    to mean) and `cost` (sum of squared distances). An empty zone's mean defaults to its centre.
    """
    stats_df = (
        zones.label(pickups_df)
        .groupBy("zone_id")
        .agg(
            count("*").alias("n_trips"),
            avg("lat").alias("mean_lat"),
            avg("lon").alias("mean_lon"),
            F.sum(col("distance") * col("distance")).alias("cost"),
        )
    )
    return (
        zones.to_table(pickups_df.sparkSession)
        .join(broadcast(stats_df), "zone_id", "left")
        .fillna(0, ["n_trips", "cost"])
        .withColumns(
            {
                "mean_lat": coalesce("mean_lat", "lat"),
                "mean_lon": coalesce("mean_lon", "lon"),
            }
        )
        .withColumn("shift", distance_to("mean_lat", "mean_lon"))
    )


def compute_zone_separation(pickups_df: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute the mean separation (simplified silhouette score) of each non-empty zone.

    A pickup at distance a from its nearest centre and b from the second-nearest has separation (b - a) / b.
    `rival_zone_id` is the most frequent second-nearest zone.
    """
    nearest_dist = col("distance")
    second_dist = col("runner_up_distance")
    pair_stats_df = (
        zones.label_with_runner_up(pickups_df)
        .groupBy("zone_id", col("runner_up_id").alias("rival"))
        .agg(
            count("*").alias("n"),
            F.sum(nearest_dist).alias("distance"),
            F.sum(
                when(second_dist == 0, 0.0).otherwise(
                    (second_dist - nearest_dist) / second_dist
                )
            ).alias("separation"),
        )
    )
    return pair_stats_df.groupBy("zone_id").agg(
        F.sum("n").alias("n_trips"),
        (F.sum("distance") / F.sum("n")).alias("mean_distance"),
        (F.sum("separation") / F.sum("n")).alias("mean_separation"),
        min_by("rival", struct(-col("n"), "rival")).alias("rival_zone_id"),
    )


def find_outlier_pickups(
    zoned_df: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return trips farther from their centre than `factor` times their zone's exact `median_distance`."""
    with cached(zoned_df.select("zone_id", "distance")) as distances_df:
        medians = find_nth_smallest_by_group(
            distances_df, "zone_id", "distance", lambda n: (n + 1) // 2
        )
    medians_df = create_local_df(
        zoned_df.sparkSession, medians.items(), "zone_id bigint, median_distance double"
    )
    return zoned_df.join(broadcast(medians_df), "zone_id").filter(
        col("distance") > factor * col("median_distance")
    )


def build_zone_crosswalk(
    pickups_df: DataFrame, old_zones: ZoneMap, new_zones: ZoneMap
) -> DataFrame:
    """Return the count and share of each old zone's trips assigned to each new zone."""
    old_labels_df = old_zones.label(pickups_df).withColumnRenamed(
        "zone_id", "old_zone_id"
    )
    relabelled_df = new_zones.label(old_labels_df).withColumnRenamed(
        "zone_id", "new_zone_id"
    )
    counts_df = relabelled_df.groupBy("old_zone_id", "new_zone_id").agg(
        count("*").alias("n_trips")
    )
    return counts_df.withColumn(
        "share_of_old",
        ratio("n_trips", F.sum("n_trips").over(Window.partitionBy("old_zone_id"))),
    )
