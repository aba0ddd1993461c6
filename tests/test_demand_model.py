"""Tests for the demand model on small examples, the model store and point-in-time replay."""

import math
from datetime import datetime

import numpy as np
import pytest

from kerbside import DemandModel, ModelError, ZoneMap
from kerbside.jobs.demand import (
    evaluate_demand,
    find_hotspots,
    holdout_accuracy,
    rank_hotspots,
)
from kerbside.jobs.demand_store import DemandStore
from kerbside.kernels import bayes
from kerbside.operators.demand_answers import (
    predict_as_of,
    normalise_requests,
    find_best_zone_within_radius,
    with_demand_predictions,
)
from kerbside.operators.demand_metrics import accuracy_by_alpha
from kerbside.plans import demand, demand_sql
from kerbside.plans.common_sql import (
    HOLDOUT,
    RECORDED_PICKUPS_CTE,
    pickups_cte,
    build_query,
)
from kerbside.plans.inputs import (
    live_pickups,
    logged_questions,
    recorded_demand,
    recorded_pickups,
    stored_zones,
)
from kerbside.sources.tables import create_local_df
from tests.support import brute_force, made_up
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support.faults import simulate_executor_loss, stopped

CELLS_SCHEMA = "zone_id bigint, time_slot int, day_no int, n_trips bigint"
FOUR_ZONES = ZoneMap.numbered([(0, 0), (0, 1), (0, 2), (0, 3)])


@pytest.fixture(scope="module")
def model(spark):
    """Zone 1 has two trips on Monday in slot 1, zones 1 to 3 have one on Tuesday in slot 2, and zone 4 has none."""
    cells_df = create_local_df(
        spark, [(1, 1, 1, 2), (1, 2, 2, 1), (2, 2, 2, 1), (3, 2, 2, 1)], CELLS_SCHEMA
    )
    return DemandModel.from_cells(cells_df, FOUR_ZONES)


@pytest.mark.parametrize(
    "slot, weekday, alpha, first, second, best, top_three, is_known",
    [
        (1, "Monday", 1, 0.216, 0.022222, [1], [1, 2, 3], True),
        (2, "Tuesday", 1, 0.096, 0.088889, [1], [1, 2, 3], True),
        (2, "Tuesday", 0.2, 0.074740, 0.146939, [2, 3], [2, 3, 1], True),
        (9, "Sunday", 1, 0.024, 0.022222, [1], [1, 2, 3], False),
        (-4, "tuesday", 1, 0.024, 0.022222, [1], [1, 2, 3], False),
    ],
)
def test_scores_ties_and_unseen_values(
    spark, model, slot, weekday, alpha, first, second, best, top_three, is_known
):
    request_df = create_local_df(
        spark, [(slot, weekday)], "time_slot int, weekday string"
    )
    prediction = with_demand_predictions(
        normalise_requests(request_df), model.answers(alpha)
    ).first()
    assert prediction.all_scores == pytest.approx([first, second, second, 0], abs=1e-6)
    assert (prediction.best_zones, prediction.top_three, prediction.is_known) == (
        best,
        top_three,
        is_known,
    )


def test_only_first_tied_zone_counts_as_correct(spark, model):
    holdout_df = create_local_df(
        spark, [(1, 1, 1, 1), (2, 2, 2, 1), (3, 2, 2, 1)], CELLS_SCHEMA
    )
    assert_same_rows(
        accuracy_by_alpha(model, holdout_df, [1, 0.2]),
        [(1.0, 5, 3, 1, 100 / 3), (0.2, 5, 3, 2, 200 / 3)],
    )


@pytest.mark.parametrize(
    "lon, n_in_reach, zone_id", [(1.9, 2, 2), (3.5, 1, 4), (9.0, 0, None)]
)
def test_radius_search_breaks_ties_by_lowest_id_and_includes_empty_zones(
    spark, model, lon, n_in_reach, zone_id
):
    request_df = made_up.create_table_df(
        spark, "demand_requests", [(1, datetime(2024, 4, 1), 2, "Tuesday", lon, 0.0)]
    )
    assert find_best_zone_within_radius(
        normalise_requests(request_df), model, reach=1.0
    ).first()[:3] == (1, n_in_reach, zone_id)


def test_priors_and_likelihoods_sum_to_one(model):
    likelihoods_df = model.likelihoods()
    for keys, probability_col in [
        (("zone_id", "feature"), "likelihood"),
        (("feature", "value"), "prior"),
    ]:
        assert {
            round(row[-1], 12)
            for row in likelihoods_df.groupBy(*keys).sum(probability_col).collect()
        } == {1.0}


def test_smoothing_must_be_positive(model):
    with pytest.raises(ValueError, match="positive"):
        model.scores([0])


def test_adding_models_with_different_zone_maps_raises(model):
    with pytest.raises(ModelError, match="different zone maps"):
        model.plus(
            DemandModel(ZoneMap.numbered(FOUR_ZONES.centres + 1), model.profiles)
        )


def create_trips_df(spark, lons):
    rows = [
        (trip_id, datetime(2024, 3, 1, 18, trip_id), lon, 40.0)
        for trip_id, lon in enumerate(lons)
    ]
    return create_local_df(
        spark, rows, "trip_id bigint, pickup_ts timestamp_ntz, lon double, lat double"
    )


def test_ranking_includes_all_zones_tied_for_first(spark):
    ranking = rank_hotspots(
        create_trips_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0]), 10, "Friday"
    ).collect()
    assert [(row.zone_rank, row.zone_id, row.is_best) for row in ranking] == [
        (n, n, True) for n in range(1, 6)
    ]


def test_holdout_trips_do_not_leak_into_zones_or_counts(spark):
    trips_df = create_trips_df(spark, [1.0, 9.0, 1.0] + [8.0] * 6 + [2.0])
    assert_same_rows(
        holdout_accuracy(trips_df, train_rows=3, test_rows=6, k=2, alphas=[1]),
        [(1.0, 3, 6, 0, 0.0)],
    )


def march_datetime(day):
    return datetime(2024, 3, day)


def test_merge_is_exactly_once_for_overlapping_repeated_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    store = DemandStore(spark, str(tmp_path))
    live_df = live_pickups(spark, odd_dir)
    store.create(recorded_demand(spark, odd_dir))
    initial_counts = store.load().counts().collect()

    def get_batch(start, end):
        return live_df.filter(
            f"received_at >= '{march_datetime(start)}' AND received_at < '{march_datetime(end)}'"
        )

    with stopped("before"):
        store.merge(get_batch(11, 12))
    assert_same_rows(store.load().counts(), initial_counts)

    day_ranges = [(11, 12), (11, 12), (9, 10), (1, 20), (10, 13)]
    assert [store.merge(get_batch(start, end)) for start, end in day_ranges] == [
        True,
        False,
        True,
        True,
        False,
    ]
    all_pickups_df = recorded_pickups(spark, odd_dir).unionByName(
        live_df, allowMissingColumns=True
    )
    assert_same_rows(
        store.load().counts(),
        DemandModel.fit(all_pickups_df, store.load().zones).counts().collect(),
    )


def test_incremental_merge_adds_only_new_trips_without_reading_history(
    spark, odd_dir, tmp_path
):
    tables = made_up.make_edge_case_tables()
    model_path = str(tmp_path / "model")
    early_rows = [row for row in tables["trip_feed"] if row[1] < march_datetime(11)]
    demand.demand_model_merge(
        spark,
        made_up.write_tables(tmp_path / "early", tables | {"trip_feed": early_rows}),
        model_path,
    )
    feed_only_dir = made_up.write_tables(
        tmp_path / "late", {"trip_feed": tables["trip_feed"]}
    )
    assert_matches_sql(
        demand.demand_model_merge(spark, feed_only_dir, model_path, 3),
        demand_sql.MERGED_COUNTS,
        odd_dir,
    )


def test_late_duplicate_and_partial_days_are_merged_exactly_once(
    spark, odd_dir, tmp_path
):
    tables = made_up.make_edge_case_tables()
    model_path = str(tmp_path / "model")
    feed = tables.pop("trip_feed")
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    late_rows = [row for row in feed if row[1].day == 10]
    # These rows share their arrival times, including the latest one, with trips that are merged before them.
    tied_rows = [row for row in feed if row[1].day == 12 and row[0] % 2]
    for rows in (
        [
            row
            for row in feed
            if row[0] not in {late[0] for late in late_rows + tied_rows}
        ],
        late_rows,
        late_rows + tied_rows,
    ):
        made_up.write_file(tmp_path / "data", "trip_feed", rows)
        merged_df = demand.demand_model_merge(spark, data_dir, model_path)
    assert_matches_sql(merged_df, demand_sql.MERGED_COUNTS, odd_dir)


def test_store_must_be_created_exactly_once(spark, model, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    with pytest.raises(ModelError, match="no demand model"):
        store.load()
    store.create(model)
    with pytest.raises(FileExistsError):
        store.create(model)
    assert store.load().zones == FOUR_ZONES
    assert_same_rows(store.load().scores(), model.scores().collect())


@pytest.mark.parametrize(
    "history", [slice(None), slice(0)], ids=["with history", "without history"]
)
def test_replay_is_exact_when_events_with_same_timestamp_span_chunks(
    spark, tmp_path, monkeypatch, history
):
    monkeypatch.setattr(bayes, "EVENTS_AT_ONCE", 3)
    tables = made_up.make_edge_case_tables()
    data_dir = made_up.write_tables(
        tmp_path, tables | {"trip_records": tables["trip_records"][history]}
    )
    inputs = (
        read(spark, data_dir)
        for read in (logged_questions, recorded_pickups, live_pickups, stored_zones)
    )
    predictions_df = predict_as_of(*inputs, events_per_stretch=7)
    simulate_executor_loss(spark)
    assert_matches_sql(predictions_df, demand_sql.ANSWERS_AS_OF, data_dir)


def test_hotspots_from_raw_trips_match_brute_force(spark, data_dir):
    trips = sql_rows(
        data_dir,
        build_query(
            RECORDED_PICKUPS_CTE,
            "SELECT time_slot, weekday FROM recorded ORDER BY trip_id",
        ),
    )
    points = brute_force.load_recorded_points(data_dir)
    centres = brute_force.fit_reference_kmeans(points)
    zone_labels = brute_force.pairwise_distances(points, centres).argmin(axis=1) + 1

    def score(zone_id):
        zone_trips = [trip for trip, zone in zip(trips, zone_labels) if zone == zone_id]
        likelihoods = (
            (sum(trip[i] == value for trip in zone_trips) + 5)
            / (len(zone_trips) + 5 * len({trip[i] for trip in trips}))
            for i, value in enumerate((4, "Monday"))
        )
        return len(zone_trips) / len(trips) * math.prod(likelihoods)

    top_three = sorted(range(1, len(centres) + 1), key=score, reverse=True)[:3]
    actual_df = find_hotspots(spark, f"{data_dir}/trip_records.parquet", 4, "Monday")
    expected = [
        (rank, zone_id, score(zone_id))
        for rank, zone_id in enumerate(top_three, start=1)
    ]
    assert_same_rows(actual_df.select("zone_rank", "zone_id", "score"), expected)


def test_holdout_accuracy_from_raw_trips_matches_brute_force(spark, sample_dir):
    select_sql = (
        "SELECT lat, lon, time_slot, isodow(pickup_ts) FROM usable ORDER BY trip_id"
    )
    train, test = (
        np.array(
            sql_rows(
                sample_dir,
                build_query(HOLDOUT, pickups_cte("usable", split), select_sql),
            )
        )
        for split in ("train_rows", "test_rows")
    )
    centres = brute_force.fit_reference_kmeans(train[:, :2])
    train_labels, test_labels = (
        brute_force.pairwise_distances(trips[:, :2], centres).argmin(axis=1)
        for trips in (train, test)
    )
    zone_sizes = np.bincount(train_labels, minlength=len(centres))

    def count_correct(alpha):
        scores = zone_sizes / len(train)
        for feature in (2, 3):
            counts = [
                np.bincount(train_labels, train[:, feature] == value, len(centres))
                for value in test[:, feature]
            ]
            scores = scores * (
                (np.array(counts) + alpha)
                / (zone_sizes + alpha * len(set(train[:, feature])))
            )
        return int((scores.argmax(axis=1) == test_labels).sum())

    actual_df = evaluate_demand(
        spark, f"{sample_dir}/trip_records.parquet", alphas=[0.01, 35.0]
    ).drop("accuracy_pct")
    assert_same_rows(
        actual_df,
        [
            (alpha, len(train), len(test), count_correct(alpha))
            for alpha in (0.01, 35.0)
        ],
    )
