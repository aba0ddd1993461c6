"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col

from kerbside import ZoneMap
from kerbside.operators.estimates import (
    estimate_distinct_points,
    find_frequent_points,
    estimate_zone_shares,
)
from kerbside.plans import estimates
from kerbside.plans.common_sql import ZONED_HISTORY_CTES, build_query
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.made_up import create_pickups_df


def run_reference_query(data_dir, query):
    return sql_rows(data_dir, build_query(ZONED_HISTORY_CTES, query))


def test_radius_percentiles_are_within_rank_error_bound(spark, data_dir):
    distances = dict(
        run_reference_query(
            data_dir,
            "SELECT zone_id, list(distance ORDER BY distance) FROM history GROUP BY 1",
        )
    )
    rows = sorted(estimates.approx_zone_radius(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (zone_id, pct) for zone_id in sorted(distances) for pct in (50, 90, 99)
    ]
    for zone_id, pct, n, radius in rows:
        min_rank = max(1, math.floor((pct / 100 - 0.002) * n))
        max_rank = math.ceil((pct / 100 + 0.002) * n)
        assert n == len(distances[zone_id])
        assert (
            distances[zone_id][min_rank - 1]
            <= radius
            <= distances[zone_id][max_rank - 1]
        )


def test_distinct_point_counts_are_within_five_percent(spark, data_dir):
    counts_sql = "SELECT zone_id, time_slot, count(*), count(DISTINCT (lat, lon)) FROM history GROUP BY ALL"
    rows = estimates.approx_distinct_pickup_points(spark, data_dir).collect()
    for row, expected in zip(
        sorted(rows), sorted(run_reference_query(data_dir, counts_sql)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert abs(row.n_points - expected[3]) <= 0.05 * expected[3]


def test_distinct_point_count_beyond_sketch_exact_range(spark):
    zoned_df = spark.range(600_000).selectExpr(
        "1L AS zone_id", "3 AS time_slot", "id % 200000 / 7 AS lat", "0d AS lon"
    )
    assert estimate_distinct_points(zoned_df).collect() == [
        (1, 3, 600_000, pytest.approx(200_000, rel=0.05))
    ]


def test_signed_zeros_count_as_one_point(spark):
    zeros_df = create_pickups_df(spark, [(0.0, 0.0), (-0.0, 0.0), (0.0, -0.0)])
    assert (
        estimate_distinct_points(
            zeros_df.selectExpr("*", "1 AS zone_id", "1 AS time_slot")
        )
        .first()
        .n_points
        == 1
    )
    assert find_frequent_points(zeros_df, min_share=1).collect() == [(0.0, 0.0, 3)]


def test_frequent_points_have_exact_counts(spark, data_dir):
    frequent_points_sql = """
    SELECT lon, lat, zone_id, count(*) AS n FROM history
    GROUP BY ALL HAVING 500 * n >= (SELECT count(*) FROM history)"""
    assert_same_rows(
        estimates.approx_busiest_pickup_points(spark, data_dir),
        run_reference_query(data_dir, frequent_points_sql),
    )


def test_finds_frequent_point_spread_across_all_partitions(spark):
    pickups_df = spark.range(0, 100_000, 1, 40).selectExpr(
        "if(id % 500 = 0, -1d, id) AS lat", "0d AS lon"
    )
    assert find_frequent_points(pickups_df).collect() == [(-1.0, 0.0, 200)]


def test_shares_cover_every_zone_and_slot(spark, data_dir):
    shares_sql = """
    SELECT time_slot, c.zone_id, count(*), avg((h.zone_id = c.zone_id)::INT)
    FROM history h, zone_centroids c GROUP BY ALL"""
    assert_same_rows(
        estimates.approx_demand_shares(spark, data_dir),
        run_reference_query(data_dir, shares_sql),
    )


def test_large_slot_is_sampled_and_small_slot_is_counted_exactly(spark):
    pickups_df = spark.range(1_000_010).selectExpr(
        "id AS trip_id",
        "if(id < 10, 2, 10) AS time_slot",
        "if(id % 10 < 3, 0d, 1d) AS lat",
        "0d AS lon",
    )
    shares_df = estimate_zone_shares(
        pickups_df, ZoneMap.numbered([(0, 0), (1, 0), (9, 9)])
    )
    exact_rows, sampled_rows = (
        sorted(shares_df.filter(col("time_slot") == slot).collect()) for slot in (2, 10)
    )
    assert exact_rows == [(2, 1, 10, 0.3), (2, 2, 10, 0.7), (2, 3, 10, 0.0)]
    assert [row.n_slot_trips for row in sampled_rows] == [1_000_000] * 3
    assert 0 < abs(sampled_rows[0].share - 0.3) <= 0.01 and sampled_rows[2].share == 0
