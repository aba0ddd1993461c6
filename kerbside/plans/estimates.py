"""Fast approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import estimates
from kerbside.operators.zone_search import fit_approx_zones
from kerbside.operators.zone_stats import compute_zone_means
from kerbside.plans.inputs import recorded_pickups, stored_zones, zoned_pickups
from kerbside.sources.scratch import resolve_output_path


def approx_zone_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save 80 zones from a summary of all pickups, then compute exact sizes and costs in one more pass."""
    output = resolve_output_path(spark, output, "zone-map")
    pickups = recorded_pickups(spark, data_dir)
    zones = fit_approx_zones(pickups)
    zones.save(spark, output)
    return compute_zone_means(pickups, zones).select(
        "zone_id", "lat", "lon", "n_trips", "cost"
    )


def approx_zone_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii containing 50%, 90% and 99% of each stored zone's pickups."""
    return estimates.compute_radius_percentiles(zoned_pickups(spark, data_dir))


def approx_distinct_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pickup points per zone and time slot.

    Low cardinality suggests a taxi rank; high cardinality suggests street hails.
    """
    return estimates.estimate_distinct_points(zoned_pickups(spark, data_dir))


def approx_busiest_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and zone of each point with at least 0.2% of all pickups, such as a taxi rank."""
    points = estimates.find_frequent_points(recorded_pickups(spark, data_dir))
    return (
        stored_zones(spark, data_dir)
        .label(points)
        .select("lon", "lat", "zone_id", "n_trips")
    )


def approx_demand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored zone's share of pickups per time slot, to within 0.01."""
    return estimates.estimate_zone_shares(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )
