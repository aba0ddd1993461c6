"""Tests comparing executor-side kernels with brute-force references on generated points."""

import pickle
import subprocess
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from kerbside.kernels import tiles
from kerbside.kernels.boxes import contenders
from kerbside.kernels.newton import grouped_loss, minimise
from kerbside.kernels.summary import summarise_points, init_centres, refine_centres
from tests.support import brute_force

seeds = st.integers(0, 2**32)


def make_lattice_points(rng, count):
    """Generate points on a coarse lattice, so that duplicate points and distance ties are common."""
    return rng.integers(-12, 12, (count, 2)) / 8 + (40.75, -73.875)


@settings(deadline=None, max_examples=60)
@given(seeds, st.integers(1, 3000), st.integers(1, 40))
def test_tiled_zone_sums_match_brute_force(seed, n_points, n_zones):
    rng = np.random.default_rng(seed)
    points = make_lattice_points(rng, n_points)
    weights = rng.integers(1, 9, n_points)
    centres = make_lattice_points(rng, n_zones)
    previous_centres = make_lattice_points(rng, n_zones)
    batches = pa.table([*points.T, weights], ["lat", "lon", "n_trips"]).to_batches(700)

    (actual,) = tiles.sum_by_zone(iter(batches), False, [centres], previous_centres)

    distances = brute_force.pairwise_distances(points, centres)
    zone_labels = distances.argmin(axis=1)
    is_reassigned = zone_labels != brute_force.pairwise_distances(
        points, previous_centres
    ).argmin(axis=1)
    terms = [1, *points.T, distances.min(axis=1) ** 2, is_reassigned]
    expected = np.transpose(
        [np.bincount(zone_labels, weights * term, n_zones) for term in terms]
    )
    np.testing.assert_allclose(actual["sums"][0].as_py(), expected.ravel(), rtol=1e-12)


@settings(deadline=None)
@given(seeds, st.integers(1, 30), st.integers(1, 2))
def test_candidates_include_nearest_centres_of_all_points_in_bounding_box(
    seed, n_zones, n_nearest
):
    rng = np.random.default_rng(seed)
    centres = make_lattice_points(rng, n_zones)
    box_min = make_lattice_points(rng, 1)
    box_size = rng.integers(0, 4, 2) / 8
    points = box_min + box_size * rng.integers(0, 5, (50, 2)) / 4
    nearest = brute_force.pairwise_distances(points, centres).argsort(
        axis=1, kind="stable"
    )[:, :n_nearest]
    assert contenders(box_min, box_min + box_size, centres, n_nearest)[0, nearest].all()


@settings(deadline=None)
@given(seeds, st.integers(1, 500), st.integers(1, 600))
def test_summarise_points_preserves_trip_count_and_mean(seed, n_points, size):
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [make_lattice_points(rng, n_points).T, rng.integers(1, 1000, n_points)]
    )
    summary = summarise_points(points, size)
    assert summary.shape[1] == min(size, np.unique(points[:2], axis=1).shape[1])
    assert summary[2].sum() == points[2].sum()
    np.testing.assert_allclose(summary[:2] @ summary[2], points[:2] @ points[2])


def test_single_outlier_gets_its_own_centre():
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            np.vstack([rng.normal((40.75, -73.9), 0.1, (5000, 2)), [(0, 0)]]).T,
            np.ones(5001),
        ]
    )
    summary = summarise_points(points, 200)
    centres, _ = refine_centres(summary, init_centres(summary, 5, rng))
    assert [0, 0] in centres.tolist()


@settings(deadline=None, max_examples=60)
@given(
    seeds,
    st.integers(1, 200),
    st.sampled_from(["noisy", "separable", "one-sided", "one place", "outlier"]),
)
def test_newton_converges_to_minimum_loss(seed, n_rows, scenario):
    rng = np.random.default_rng(seed)
    stddev = 0 if scenario == "one place" else 0.1
    features = np.column_stack(
        [
            rng.normal((-73.9, 40.75), stddev, (n_rows, 2)),
            rng.integers(0, 48, n_rows) / 2,
        ]
    )
    if scenario == "outlier":
        features[0, :2] = 9999, -9999
    noise = rng.logistic(0, 5, n_rows) * (scenario != "separable")
    is_positive = (features[:, 2] + noise > 12.2) | (scenario == "one-sided")
    loss = partial(grouped_loss, features, np.ones(n_rows), is_positive[None])
    result = minimise(loss, np.zeros((1, 3)), np.zeros((3, 3)))
    brute_force.assert_near_optimal(
        result.objective[0] / n_rows, features, is_positive, result.weights[0]
    )


@pytest.mark.parametrize("coordinate", [1e4, 1e9, -1e9, 1e12, -1e12])
def test_newton_converges_with_corrupt_position_from_cold_and_warm_start(coordinate):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal((-73.9, 40.75), 0.1, (5000, 2)), rng.random(5000) * 24]
    )
    is_positive = features @ (4.35, 7.88, 0.1) + rng.logistic(size=5000) > 0
    is_positive[0] = True

    def fit(initial_weights=None):
        loss = partial(grouped_loss, features, np.ones(5000), is_positive[None])
        return minimise(loss, np.zeros((1, 3)), np.zeros((3, 3)), initial_weights)

    clean_fit = fit()
    # The corrupt row adds no loss on the correct side of the decision boundary; otherwise it forces w_lon = -w_lat.
    reference_features = (
        features
        if coordinate > 0
        else np.column_stack([features[:, 0] - features[:, 1], features[:, 2]])
    )
    min_loss = 4999 * brute_force.compute_min_loss(
        reference_features[1:], is_positive[1:]
    )
    features[0, :2] = coordinate
    assert [fit().objective[0], fit(clean_fit.weights).objective[0]] == pytest.approx(
        [min_loss, min_loss], rel=1e-3
    )


def test_kernels_run_without_package_installed(tmp_path):
    program = "import pickle, sys; task, batch = pickle.load(sys.stdin.buffer); print(len(list(task([batch]))))"
    batch = pa.record_batch({"lat": [1.0], "lon": [2.0], "n_trips": [3]})
    payload = cloudpickle.dumps((tiles.pack, batch), pickle.HIGHEST_PROTOCOL)
    result = subprocess.run(
        [sys.executable, "-I", "-c", program],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"1", result.stderr
