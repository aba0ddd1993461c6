"""Tests for zone map seeding, k-means fitting and resuming from checkpoints."""

from collections import Counter
from itertools import islice

import numpy as np
import pytest

from kerbside import InputError, ModelError, ZoneMap
from kerbside.jobs.resumable_fit import fit_resumably
from kerbside.operators import kmeans
from kerbside.operators.kmeans import fit_zones, point_set, run_kmeans
from kerbside.operators.seeding import (
    select_first_seeds,
    sample_random_seeds,
    select_spread_seeds,
)
from kerbside.operators.zone_search import reseed_empty_zones, fit_approx_zones
from kerbside.plans import estimates, zones
from kerbside.plans.inputs import recorded_pickups
from tests.support import brute_force
from tests.support.faults import simulate_executor_loss
from tests.support.made_up import create_pickups_df

DUPLICATE_SEEDS = [(0.0, 0.0), (0.0, 0.0), (0.0, 3.0), (0.0, 9.0)]
RANDOM_POINTS = (
    np.random.default_rng(1)
    .normal((40.75, -73.9), 0.1, (600, 2))
    .astype(np.float32)
    .astype(float)
)


@pytest.mark.parametrize(
    "iterations, centres",
    [(1, [[0, 3], [0, 0]]), (2, [[0, 6], [0, 0]]), (3, [[0, 6], [0, 0]])],
)
def test_duplicate_seed_keeps_centre_while_empty_and_is_assigned_trips_later(
    spark, iterations, centres
):
    fit = fit_zones(
        create_pickups_df(spark, DUPLICATE_SEEDS), k=2, iterations=iterations
    )
    assert (fit.zones.centres.tolist(), fit.n_trips.tolist()) == (centres, [2, 2])


def test_rounding_error_does_not_reassign_trips_to_duplicate_centre(spark):
    assert 0.1 * 3 / 3 != 0.1
    assert fit_zones(
        create_pickups_df(spark, [(0.1, 0.1)] * 3), k=2, iterations=1
    ).n_trips.tolist() == [3, 0]


def test_fit_caps_zone_count_at_trip_count_and_rejects_empty_input(spark):
    assert len(fit_zones(create_pickups_df(spark, DUPLICATE_SEEDS)).zones) == 4
    with pytest.raises(InputError, match="no usable trip"):
        fit_zones(create_pickups_df(spark, []))


@pytest.mark.parametrize("direct_sums", [0, kmeans.MAX_DIRECT_SUMS])
def test_fit_is_independent_of_partitioning_and_aggregation_strategy(
    spark, monkeypatch, direct_sums
):
    monkeypatch.setattr(kmeans, "MAX_DIRECT_SUMS", direct_sums)
    fit = fit_zones(
        create_pickups_df(spark, RANDOM_POINTS).repartition(7, "lon"),
        k=12,
        iterations=6,
    )
    assert (
        fit.zones.centres.tolist()
        == brute_force.fit_reference_kmeans(RANDOM_POINTS, 12, 6).tolist()
    )


def test_batched_fits_converge_independently(spark):
    initial_maps = [ZoneMap.numbered(RANDOM_POINTS[:k]) for k in (1, 12)]
    with point_set(create_pickups_df(spark, RANDOM_POINTS)) as points:
        fit_k1, fit_k12 = run_kmeans(points, initial_maps, iterations=4)
    assert (
        fit_k1.iterations,
        fit_k1.converged,
        fit_k12.iterations,
        fit_k12.converged,
    ) == (2, True, 4, False)
    assert fit_k12.cost == pytest.approx(
        brute_force.cost(
            RANDOM_POINTS, brute_force.fit_reference_kmeans(RANDOM_POINTS, 12, 4)
        )
    )


def test_fit_recovers_from_executor_loss_before_every_pass(spark, monkeypatch):
    original_assign = kmeans.PointSet.assign
    monkeypatch.setattr(
        kmeans.PointSet,
        "assign",
        lambda *args: simulate_executor_loss(spark) or original_assign(*args),
    )
    fit = fit_zones(create_pickups_df(spark, RANDOM_POINTS), k=12, iterations=6)
    assert (
        fit.zones.centres.tolist()
        == brute_force.fit_reference_kmeans(RANDOM_POINTS, 12, 6).tolist()
    )


def test_interrupted_fit_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    pickups_df = create_pickups_df(spark, RANDOM_POINTS)
    path = str(tmp_path / "stopped")
    uninterrupted = list(
        fit_resumably(pickups_df, str(tmp_path / "whole"), k=9, iterations=7)
    )
    assert (
        list(islice(fit_resumably(pickups_df, path, k=9, iterations=7), 3))
        == uninterrupted[:3]
    )

    assign_calls = []
    original_assign = kmeans.PointSet.assign
    monkeypatch.setattr(
        kmeans.PointSet,
        "assign",
        lambda *args: assign_calls.append(1) or original_assign(*args),
    )
    assert list(fit_resumably(pickups_df, path, k=9, iterations=7)) == uninterrupted
    assert len(assign_calls) == 4
    assert [step.cost for step in uninterrupted] == sorted(
        (step.cost for step in uninterrupted), reverse=True
    )


@pytest.mark.parametrize(
    "n_points, k, iterations", [(600, 8, 2), (600, 9, 3), (599, 9, 2)]
)
def test_resume_rejects_checkpoint_with_different_parameters_or_input(
    spark, tmp_path, n_points, k, iterations
):
    list(
        fit_resumably(
            create_pickups_df(spark, RANDOM_POINTS), str(tmp_path), k=9, iterations=2
        )
    )
    with pytest.raises(ModelError, match="holds a fit made with"):
        list(
            fit_resumably(
                create_pickups_df(spark, RANDOM_POINTS[:n_points]),
                str(tmp_path),
                k,
                iterations,
            )
        )


def test_random_seeds_are_distinct_input_rows_and_reproducible(spark, data_dir):
    pickups_df = recorded_pickups(spark, data_dir)
    valid_rows = set(pickups_df.select("trip_id", "lat", "lon").collect())
    sampled_rows = zones.zone_seed_sample(spark, data_dir, seed=11).collect()
    assert [row.zone_id for row in sampled_rows] == list(
        range(1, min(4, len(valid_rows)) + 1)
    )
    assert len({row[1:] for row in sampled_rows} & valid_rows) == len(sampled_rows)
    assert (
        sample_random_seeds(pickups_df.repartition(5, "lat"), 4, seed=11).collect()
        == sampled_rows
    )


def test_random_seeds_are_sampled_uniformly(spark):
    pickups_df = create_pickups_df(spark, RANDOM_POINTS)
    samples = [
        {row.trip_id for row in sample_random_seeds(pickups_df, 100, seed).collect()}
        for seed in range(12)
    ]
    bucket_counts = Counter(trip_id // 100 for sample in samples for trip_id in sample)
    assert all(150 < bucket_counts[bucket] < 250 for bucket in range(6))
    assert len(samples[0] & samples[1]) < 35


def verify_and_get_cost(result_df, saved_map: ZoneMap, points) -> float:
    """Verify all 80 reported zones by brute force against the saved centres and return the total cost."""
    rows = sorted(result_df.collect())
    assert [row.zone_id for row in rows] == list(range(1, 81))
    assert [[row.lat, row.lon] for row in rows] == saved_map.centres.tolist()
    distances = brute_force.pairwise_distances(points, saved_map.centres)
    labels = distances.argmin(axis=1)
    assert [row.n_trips for row in rows] == np.bincount(labels, minlength=80).tolist()
    assert [row.cost for row in rows] == pytest.approx(
        np.bincount(labels, distances.min(axis=1) ** 2, 80)
    )
    return sum(row.cost for row in rows)


def test_best_seeding_is_no_worse_than_baseline_and_fills_empty_zones(
    spark, data_dir, tmp_path
):
    points = brute_force.load_recorded_points(data_dir)
    result_df = zones.zone_fit_best_seeding(spark, data_dir, str(tmp_path))
    baseline_cost = brute_force.cost(points, brute_force.fit_reference_kmeans(points))
    assert (
        verify_and_get_cost(
            result_df, ZoneMap.load(spark, str(tmp_path / "zones")), points
        )
        <= baseline_cost
    )
    assert result_df.filter("n_trips > 0").count() == min(
        80, len(np.unique(points, axis=0))
    )
    assert dict(spark.read.parquet(str(tmp_path / "starts")).collect())[
        "first rows"
    ] == pytest.approx(baseline_cost)


def test_approx_fit_cost_is_within_tolerance_of_baseline(spark, data_dir, tmp_path):
    points = brute_force.load_recorded_points(data_dir)
    path = str(tmp_path / "zones")
    result_df = estimates.approx_zone_fit(spark, data_dir, path)
    baseline_cost = brute_force.cost(points, brute_force.fit_reference_kmeans(points))
    assert (
        verify_and_get_cost(result_df, ZoneMap.load(spark, path), points)
        <= 1.1 * baseline_cost
    )


def test_approx_fit_cost_is_within_tolerance_of_ideally_seeded_baseline(spark):
    true_centres = np.array(list(np.ndindex(8, 10))) * 0.05 + (40.6, -74.1)
    points = np.tile(true_centres, (150, 1)) + np.random.default_rng(2).normal(
        0, 0.009, (12_000, 2)
    )
    approx_map = fit_approx_zones(create_pickups_df(spark, points))
    assert brute_force.cost(points, approx_map.centres) <= 1.01 * brute_force.cost(
        points, brute_force.fit_reference_kmeans(points)
    )


def test_approx_fit_handles_one_dense_cell_among_many_sparse_cells(spark):
    cell_size = 2.0**-11
    origin = ("40.75d", "-73.9375d")
    dense_df = spark.range(20_000_000).selectExpr(
        "id AS trip_id",
        f"{origin[0]} + (id * 21 % 1600 div 40 - 19.5d) / 41 * {cell_size}d AS lat",
        f"{origin[1]} + (id * 21 % 40 - 19.5d) / 41 * {cell_size}d AS lon",
    )
    sparse_df = spark.range(64 * 64).selectExpr(
        "id + 20000000",
        f"{origin[0]} + (id div 64 - 32) * {cell_size}d",
        f"{origin[1]} + (id % 64 - 32) * {cell_size}d",
    )
    pickups_df = dense_df.union(sparse_df)
    with point_set(pickups_df) as points:
        (approx_fit,), (baseline_fit,) = points.assign(
            [fit_approx_zones(pickups_df)]
        ), run_kmeans(points, [select_first_seeds(pickups_df, 80)])
    assert approx_fit.cost <= 1.1 * baseline_fit.cost


def test_spread_seeds_resolve_pickups_within_a_few_metres(spark):
    points = (RANDOM_POINTS - RANDOM_POINTS[0]) * 1e-4 + RANDOM_POINTS[0]
    seed_map = select_spread_seeds(create_pickups_df(spark, points), k=10, attempts=2)[
        0
    ]
    baseline_centres = brute_force.fit_reference_kmeans(points, 10)
    assert brute_force.cost(points, seed_map.centres) <= 1.1 * brute_force.cost(
        points, baseline_centres
    )


def test_empty_zones_are_reseeded_at_farthest_points(spark):
    pickups_df = create_pickups_df(spark, DUPLICATE_SEEDS)
    with point_set(pickups_df) as points:
        (initial_fit,) = points.assign([ZoneMap.numbered([(0, 4)] * 4)])
        reseeded_fit = reseed_empty_zones(initial_fit, pickups_df, points)
    assert (initial_fit.n_occupied, reseeded_fit.n_occupied, reseeded_fit.cost) == (
        1,
        3,
        0.0,
    )
