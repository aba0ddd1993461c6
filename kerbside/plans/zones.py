"""Pickup zone clustering, assignment and evaluation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from kerbside.jobs.resumable_fit import fit_resumably
from kerbside.jobs.zoned_table import ZonedTripTable
from kerbside.jobs.zoned_view import count_zone_trips, zoned_view
from kerbside.operators import zone_stats
from kerbside.operators.features import filter_valid_pickup_times, usable_pickups
from kerbside.operators.kmeans import (
    DEFAULT_NUM_ZONES,
    fit_zones,
    point_set,
    run_kmeans,
)
from kerbside.operators.seeding import select_first_seeds, sample_random_seeds
from kerbside.operators.split import split_holdout
from kerbside.operators.zone_map import ZoneMap
from kerbside.operators.zone_search import search_zones
from kerbside.plans.inputs import recorded_pickups, stored_zones, zoned_pickups
from kerbside.sources.files import require_new_path
from kerbside.sources.scratch import checkpointed, new_scratch_path, resolve_output_path
from kerbside.sources.tables import create_local_df, read_table, write_table

log = logging.getLogger(__name__)

ZONE_COUNTS = (4, 20, 40, 80)
CONVERGENCE_TOLERANCE_DEGREES = 0.001


def zone_assign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the nearest stored zone for each trip with a pickup time; the zone is null without coordinates."""
    trips = filter_valid_pickup_times(read_table(spark, data_dir, "trip_records"))
    zoned_df = stored_zones(spark, data_dir).label(trips, keep_unplaced=True)
    labels = zoned_df.select("trip_id", "pickup_ts", "zone_id", "distance")
    return write_table(labels, resolve_output_path(spark, output, "zone-labels"))


def trips_with_stored_labels(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Join trips on `trip_id` to the zone labels at `labels_path`, running `zone_assign` if no path is given."""
    labels = (
        spark.read.parquet(labels_path) if labels_path else zone_assign(spark, data_dir)
    )
    return read_table(spark, data_dir, "trip_records").join(
        labels.select("trip_id", "zone_id").dropna(), "trip_id"
    )


def fullest_zone_trips(
    spark: SparkSession, data_dir: str, time_slot: int = 10, weekday: str = "Friday"
) -> DataFrame:
    """Return the trips in the busiest stored zone overall, filtered by time slot and weekday."""
    zoned_df = zoned_pickups(spark, data_dir)
    busiest_zone_rows = (
        zoned_df.groupBy("zone_id").count().orderBy(desc("count"), "zone_id").take(1)
    )
    trips = zone_stats.filter_trips_by_zone(
        zoned_df, [row.zone_id for row in busiest_zone_rows], time_slot, weekday
    )
    return trips.select("trip_id", "pickup_ts", "lon", "lat", "zone_id")


def zoned_trips_sql(
    spark: SparkSession, data_dir: str, time_slot: int = 10, weekday: str = "Friday"
) -> DataFrame:
    """Count trips per stored zone for a time slot and weekday, using Spark SQL on a cached view."""
    zones = stored_zones(spark, data_dir)
    with zoned_view(recorded_pickups(spark, data_dir), zones) as view:
        counts = checkpointed(count_zone_trips(spark, view, time_slot, weekday))
    return zones.with_empty_zones(counts, *counts.columns)


def zoned_trips_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into the zoned trip table and return it. Reruns on the same `output` are idempotent."""
    table = ZonedTripTable(spark, output or new_scratch_path(spark, "zoned-trips"))
    if not table.exists():
        table.create(
            read_table(spark, data_dir, "trip_records"), stored_zones(spark, data_dir)
        )
    table.merge(read_table(spark, data_dir, "trip_corrections"))
    return table.read()


def occupied_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty stored zone with the bounding box of its pickups."""
    return zone_stats.compute_zone_extents(zoned_pickups(spark, data_dir))


def zone_first_seeds(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_ZONES
) -> DataFrame:
    """Return the default initial centroids: the first `k` valid pickups, including duplicate points."""
    return select_first_seeds(recorded_pickups(spark, data_dir), k).to_table(spark)


def zone_seed_sample(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of pickups to use as initial centroids."""
    return sample_random_seeds(recorded_pickups(spark, data_dir), k, seed)


def zone_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all pickups into 80 zones in 30 iterations, and save the zone map."""
    output = resolve_output_path(spark, output, "zone-map")
    fit = fit_zones(recorded_pickups(spark, data_dir))
    fit.zones.save(spark, output)
    return fit.to_table(spark).drop("cost")


def fitted_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit zones with the default settings and assign each valid trip to its nearest zone."""
    pickups = recorded_pickups(spark, data_dir)
    return (
        fit_zones(pickups).zones.label(pickups).select("trip_id", "zone_id", "distance")
    )


def zone_fit_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-iteration convergence metrics for the default fit. Rerun with the same `output` to resume."""
    history = fit_resumably(
        recorded_pickups(spark, data_dir), output or new_scratch_path(spark, "zone-fit")
    )
    rows = [
        (stats.number, stats.cost, stats.n_occupied, stats.n_changed, stats.max_shift)
        for stats in history
    ]
    return create_local_df(
        spark,
        rows,
        "round_no int, cost double, n_occupied bigint, n_changed bigint, max_shift double",
    )


def zone_count_sweep(
    spark: SparkSession, data_dir: str, counts: tuple[int, ...] = ZONE_COUNTS
) -> DataFrame:
    """Compare k-means cost and cluster balance across zone counts. All fits share the same passes over the data."""
    pickups = recorded_pickups(spark, data_dir)
    seeds = select_first_seeds(pickups, max(counts))
    with point_set(pickups) as points:
        fits = run_kmeans(points, [ZoneMap.numbered(seeds.centres[:k]) for k in counts])
    rows = [
        (k, fit.cost, fit.n_occupied, fit.n_trips.max() / fit.n_trips.sum())
        for k, fit in zip(counts, fits)
    ]
    return create_local_df(
        spark, rows, "k int, cost double, n_occupied bigint, largest_share double"
    )


def zone_fit_best_seeding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lowest-cost 80-zone fit from several initializations, saving its map and the cost of each run."""
    output = output or new_scratch_path(spark, "zone-search")
    costs_path, zones_path = (
        require_new_path(spark, f"{output}/{name}") for name in ("starts", "zones")
    )
    best_fit, cost_by_init = search_zones(recorded_pickups(spark, data_dir))
    log.info("Total cost of each start: %s", cost_by_init)
    costs = create_local_df(spark, cost_by_init.items(), "start string, cost double")
    costs.coalesce(1).write.parquet(costs_path)
    best_fit.zones.save(spark, zones_path)
    return best_fit.to_table(spark)


def zone_refit_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the stored centroids to convergence or the iteration limit, and save a new map with the same IDs."""
    output = resolve_output_path(spark, output, "zone-map")
    with point_set(recorded_pickups(spark, data_dir)) as points:
        (fit,) = run_kmeans(
            points,
            [stored_zones(spark, data_dir)],
            tolerance=CONVERGENCE_TOLERANCE_DEGREES,
        )
    fit.zones.save(spark, output)
    convergence_cols = {
        "n_rounds": lit(fit.iterations),
        "converged": lit(fit.converged),
    }
    return fit.to_table(spark).drop("cost").withColumns(convergence_cols)


def zone_refit_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk of trip counts from the stored zones to zones refitted with the default settings."""
    pickups = recorded_pickups(spark, data_dir)
    return zone_stats.build_zone_crosswalk(
        pickups, stored_zones(spark, data_dir), fit_zones(pickups).zones
    )


def zone_centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means update on the stored centroids and return their new coordinates and shift distances."""
    means = zone_stats.compute_zone_means(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )
    return means.selectExpr(
        "zone_id", "n_trips", "mean_lat AS lat", "mean_lon AS lon", "shift"
    )


def holdout_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign holdout trips to zones fitted on the training set only."""
    zones, test_df = _fit_on_training_trips(spark, data_dir)
    return zones.label(test_df).select("trip_id", "zone_id", "distance")


def zone_holdout_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare centroids fitted on the training set with the mean coordinates of their assigned holdout trips."""
    zones, test_df = _fit_on_training_trips(spark, data_dir)
    means = zone_stats.compute_zone_means(test_df, zones).filter(col("n_trips") > 0)
    comparison_df = means.select(
        "zone_id", "lat", "lon", "n_trips", "mean_lat", "mean_lon"
    )
    return comparison_df.toDF(
        "zone_id", "centre_lat", "centre_lon", "n_test", "test_lat", "test_lon"
    )


def zone_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored zone's cohesion and its separation from the nearest neighbouring zone."""
    return zone_stats.compute_zone_separation(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def zone_outlier_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups whose distance to their centroid exceeds three times the zone's median.

    These indicate GPS errors or areas that the zone map does not cover.
    """
    outliers = zone_stats.find_outlier_pickups(zoned_pickups(spark, data_dir))
    return outliers.select("trip_id", "zone_id", "distance", "median_distance")


def _fit_on_training_trips(
    spark: SparkSession, data_dir: str
) -> tuple[ZoneMap, DataFrame]:
    train_df, test_df = map(
        usable_pickups, split_holdout(read_table(spark, data_dir, "trip_records"))
    )
    return fit_zones(train_df).zones, test_df
