"""Tests for order statistics, holdout splits and skew-resistant joins."""

import math
import random

import pytest

from kerbside.operators import lookup_join, selection
from kerbside.operators.lookup_join import join_lookup
from kerbside.operators.selection import select_first_rows, find_nth_smallest_by_group
from kerbside.operators.split import split_holdout, exclude_seen_rows
from kerbside.plans import trips
from kerbside.sources.tables import create_local_df, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import get_executed_plan

RNG = random.Random(5)
GROUPS = {
    "bigint": [
        [-(2**63), 2**63 - 1, *(2**62 + offset for offset in range(40))],
        [RNG.randrange(10) for _ in range(300)],
        [7],
    ],
    "double": [
        [10.0**exponent for exponent in range(-8, 9)],
        [0.0] * 200 + [RNG.random() for _ in range(200)],
        [1.0, math.nextafter(1.0, 2), math.inf, math.inf],
        [0.0, 5e-324, 1e-323],
    ],
}


@pytest.mark.parametrize("kind", GROUPS)
@pytest.mark.parametrize("share", [0, 0.5, 0.51, 1])
def test_nth_smallest_matches_full_sort(spark, monkeypatch, kind, share):
    def get_rank(n):
        return max(1, math.ceil(share * n))

    monkeypatch.setattr(selection, "PARTS_PER_RANGE", 16)
    rows = [
        (group, value)
        for group, values in enumerate(GROUPS[kind])
        for value in (*values, None)
    ]
    actual = find_nth_smallest_by_group(
        create_local_df(spark, rows, f"g int, v {kind}"), "g", "v", get_rank
    )
    assert actual == {
        group: sorted(values)[get_rank(len(values)) - 1]
        for group, values in enumerate(GROUPS[kind])
    }


@pytest.mark.parametrize("count", [0, 1, 33, 1000])
def test_select_first_rows_returns_lowest_keys(spark, count):
    result_df = select_first_rows(spark.range(-150, 150, 3).repartition(4), "id", count)
    assert (
        sorted(row.id for row in result_df.collect())
        == list(range(-150, 150, 3))[:count]
    )


def test_first_trips_selects_lowest_trip_ids(spark, odd_dir):
    expected_sql = "FROM trip_records ORDER BY trip_id LIMIT 137"
    assert_matches_sql(trips.first_trips(spark, odd_dir, 137), expected_sql, odd_dir)


@pytest.mark.parametrize(
    "notes, sizes, train, test",
    [
        ("abaccd", {"train_rows": 2, "test_rows": 5}, [0, 1], [3, 5]),
        ("abaccd", {"train_rows": 3, "test_rows": 1}, [0, 1, 2], [3]),
        (
            "abaccd",
            {"train_rows": 1_120_000, "test_rows": 28_000},
            [0, 1, 2, 3, 4, 5],
            [],
        ),
        ("abaccd", {}, [0, 1, 2, 3], [5]),
        ("a", {}, [], [0]),
        ([None, "", "a", "A", "a ", None, ""], {"train_rows": 1}, [0], [1, 2, 3, 4]),
    ],
)
def test_holdout_excludes_training_rows_and_duplicates(
    spark, notes, sizes, train, test
):
    df = create_local_df(
        spark, list(enumerate(notes))[::-1], "trip_id bigint, `trip.note` string"
    )
    assert [
        sorted(row.trip_id for row in split_df.collect())
        for split_df in split_holdout(df, **sizes)
    ] == [train, test]


def test_train_and_test_splits_are_written_with_all_columns(spark, odd_dir, tmp_path):
    splits_df = trips.holdout_split(spark, odd_dir, str(tmp_path))
    trips_df = read_table(spark, odd_dir, "trip_records")
    for split_name in ("train", "test"):
        expected_df = trips_df.join(
            splits_df.filter(splits_df.split == split_name), "trip_id", "left_semi"
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / split_name)), expected_df.collect()
        )


def test_null_and_nan_equal_themselves_but_not_each_other(spark):
    df = create_local_df(spark, zip([1.0, 1.0, 2.0, 2.0, None, math.nan]), "x double")
    assert_same_rows(
        exclude_seen_rows(df, create_local_df(spark, zip([2.0, math.nan]), "x double")),
        [(1.0,), (None,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "limit, strategy", [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, how, limit, strategy
):
    monkeypatch.setattr(lookup_join, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup_join, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(900).selectExpr("if(id < 600, 0, id % 7) AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", how, numbered_by="id")
    assert strategy in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
