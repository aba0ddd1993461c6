"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from kerbside import ZoneMap
from kerbside.operators import estimates
from kerbside.plans import demand, surcharge, zones
from kerbside.plans.inputs import zoned_pickups
from tests.support.plans import get_metric_values, get_executed_plan, recorded_plans


def count_table_scans(table, plans):
    return sum(
        bool(re.search(rf"Location: .*{table}\.parquet", plan)) for plan in plans
    )


@pytest.mark.parametrize(
    "query",
    [
        zoned_pickups,
        surcharge.surcharge_misclassified,
        surcharge.surcharge_binary_predictions,
    ],
)
def test_labelling_and_scoring_avoid_shuffles_joins_and_python_udfs(
    spark, odd_dir, query
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_executed_plan(query(spark, odd_dir))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    with recorded_plans(spark) as plans:
        zones.occupied_zones(spark, odd_dir).collect()
    assert (
        "struct<lpep_pickup_datetime:timestamp_ntz,pickup_longitude:double,pickup_latitude:double>"
        in plans[0]
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(lpep_pickup_datetime\).*LessThan\(pickup_latitude",
        plans[0],
    )


def test_filter_does_not_recompute_zone_label(spark):
    labelled_df = ZoneMap.numbered([(0, 0), (5, 5)]).label(
        spark.range(9).selectExpr("id / 2 AS lat", "id / 3 AS lon")
    )
    assert (
        get_executed_plan(labelled_df.filter("zone_id = 2 AND distance > 1")).count(
            "transform("
        )
        == 1
    )


@pytest.mark.parametrize(
    "query, scans",
    [
        (zones.zone_fit, 2),
        (zones.zone_count_sweep, 2),
        (demand.demand_cross_validation, 1),
        (demand.demand_rolling_backtest, 1),
        (demand.demand_model_merge, 1),
        (demand.demand_answers_as_of, 1),
    ],
)
def test_iterations_folds_and_batches_do_not_rescan_trips(spark, odd_dir, query, scans):
    with recorded_plans(spark) as plans:
        query(spark, odd_dir).collect()
    assert count_table_scans("trip_records", plans) == scans


def test_auc_shuffles_margins_only_twice(spark, odd_dir):
    plan = get_executed_plan(surcharge.surcharge_auc(spark, odd_dir))
    window_subplan = plan[plan.rindex("Window ") :]
    assert window_subplan.count("Exchange") == 2 and "rangepartitioning" not in plan


def test_sketch_aggregation_does_not_fall_back_to_sort(spark, monkeypatch):
    def run_and_count_fallbacks(df):
        df.collect()
        return get_metric_values(df, "numTasksFallBacked")

    monkeypatch.setattr(estimates, "checkpointed", run_and_count_fallbacks)
    zoned_df = spark.range(50_000).selectExpr(
        "id % 80 AS zone_id", "id % 11 AS time_slot", "id AS lat", "0 AS lon"
    )
    assert estimates.estimate_distinct_points(zoned_df) == [0, 0]
