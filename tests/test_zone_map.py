"""Tests that grid-based zone labelling matches a brute-force search over all centres."""

import math

import numpy as np
import pytest

from kerbside import ModelError, ZoneMap
from kerbside.limits import MAX_ZONES
from kerbside.operators.zone_stats import compute_zone_separation
from tests.support import brute_force
from tests.support.made_up import create_pickups_df

CITY_CENTRE = (40.75, -73.875)
RNG = np.random.default_rng(3)
MAPS = {
    "city": np.vstack([RNG.normal(CITY_CENTRE, 0.1, (79, 2)), [(0, 0)]]),
    "lattice with twins": RNG.integers(-4, 4, (40, 2)) / 16 + CITY_CENTRE,
    "two cities": np.vstack(
        [
            RNG.normal(CITY_CENTRE, 0.1, (20, 2)),
            RNG.normal(CITY_CENTRE[::-1], 0.1, (15, 2)),
        ]
    ),
    "one street": np.column_stack([np.full(9, 40.75), np.linspace(-74, -73.75, 9)]),
    "many zones": RNG.normal(CITY_CENTRE, 0.1, (500, 2)),
}
POINTS = np.vstack(
    [
        RNG.integers(-16, 16, (1500, 2)) / 32 + CITY_CENTRE,
        *(
            RNG.normal(CITY_CENTRE, spread, (400, 2))
            for spread in (0.1, 1, 100, 1e4, 1e17)
        ),
        RNG.normal(CITY_CENTRE[::-1], 0.1, (100, 2)),
        [(0, 0), (1e200, -1e200), (-1.7e308, 1.7e308)],
    ]
)


def get_column_values(rows, column_name):
    return [row[column_name] for row in sorted(rows)]


@pytest.mark.parametrize("centres", MAPS.values(), ids=MAPS)
def test_nearest_zone_matches_brute_force_and_breaks_ties_by_lowest_id(spark, centres):
    rows = ZoneMap.numbered(centres).label(create_pickups_df(spark, POINTS)).collect()
    distances = brute_force.pairwise_distances(POINTS, centres)
    assert get_column_values(rows, "zone_id") == (distances.argmin(axis=1) + 1).tolist()
    assert get_column_values(rows, "distance") == distances.min(axis=1).tolist()


@pytest.mark.parametrize("centres", MAPS.values(), ids=MAPS)
def test_runner_up_matches_brute_force(spark, centres):
    rows = (
        ZoneMap.numbered(centres)
        .label_with_runner_up(create_pickups_df(spark, POINTS))
        .collect()
    )
    ranked_ids = (
        brute_force.pairwise_distances(POINTS, centres).argsort(axis=1, kind="stable")
        + 1
    )
    assert [
        get_column_values(rows, "zone_id"),
        get_column_values(rows, "runner_up_id"),
    ] == ranked_ids[:, :2].T.tolist()


@pytest.mark.parametrize("centres", MAPS.values(), ids=MAPS)
def test_radius_search_includes_centres_on_boundary(spark, centres):
    rows = (
        ZoneMap.numbered(centres)
        .with_zones_in_reach(create_pickups_df(spark, POINTS), 1 / 16)
        .collect()
    )
    expected = [
        np.flatnonzero(row <= 1 / 16).tolist()
        for row in brute_force.pairwise_distances(POINTS, centres)
    ]
    assert [
        [zone.position for zone in zones]
        for zones in get_column_values(rows, "in_reach")
    ] == expected


def test_trips_with_invalid_coordinates_are_dropped_or_kept_with_nulls(spark):
    zone_map = ZoneMap.numbered([(0, 0), (3, 4)])
    pickups_df = create_pickups_df(
        spark, [(3.0, 5.0), (None, 1.0), (math.nan, 1.0), (1.0, -math.inf)]
    )
    assert get_column_values(zone_map.label(pickups_df).collect(), "zone_id") == [2]
    all_rows = zone_map.label(pickups_df, keep_unplaced=True).collect()
    assert (
        get_column_values(all_rows, "zone_id"),
        get_column_values(all_rows, "distance"),
    ) == ([2, None, None, None], [1.0, None, None, None])


def test_zone_separation_breaks_runner_up_frequency_ties_by_lowest_id(spark):
    zone_map = ZoneMap.numbered([(0, 0), (0, 4), (0, -4)])
    assert compute_zone_separation(
        create_pickups_df(spark, [(0.0, -1.0), (0.0, 1.0)]), zone_map
    ).collect() == [(1, 2, 1.0, 2 / 3, 2)]


def test_saved_map_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    zone_map = ZoneMap(np.array([-5, 2**40]), MAPS["city"][:2])
    path = str(tmp_path / "zones")
    zone_map.save(spark, path)
    with pytest.raises(Exception, match="already exists"):
        ZoneMap.numbered([(0, 0)]).save(spark, path)
    assert ZoneMap.load(spark, path) == zone_map != ZoneMap.numbered(zone_map.centres)


@pytest.mark.parametrize(
    "n_rows, zone_id, lat",
    [
        (0, "id", "1d"),
        (MAX_ZONES.default + 1, "id", "1d"),
        (2, "1L", "1d"),
        (1, "id", "double('nan')"),
    ],
)
def test_from_table_rejects_empty_oversized_duplicate_id_and_non_finite_maps(
    spark, n_rows, zone_id, lat
):
    with pytest.raises(ModelError):
        ZoneMap.from_table(
            spark.range(n_rows).selectExpr(
                f"{zone_id} AS zone_id", f"{lat} AS lat", "1d AS lon"
            )
        )


def test_session_config_overrides_max_zones(spark):
    session = spark.newSession()
    session.conf.set(MAX_ZONES.setting, 2500)
    assert (
        len(
            ZoneMap.from_table(
                session.range(2500).selectExpr(
                    "id AS zone_id", "1d AS lat", "1d AS lon"
                )
            )
        )
        == 2500
    )
