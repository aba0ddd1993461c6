"""Tests that streaming results are independent of micro-batch boundaries and crash timing."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside import InputError
from kerbside.operators.surcharge_model import build_constant_model
from kerbside.plans import live, live_sql
from kerbside.plans.inputs import load_surcharge_model, stored_zones
from kerbside.sources import versioned
from kerbside.sources.tables import stream_table
from kerbside.streaming.surcharge import IncrementalSurchargeTrainer, SurchargeScorer
from kerbside.streaming.zones import ZoneDemandCounter, ZoneLabeller, ZoneTracker
from tests.support import brute_force, made_up
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support.faults import stopped

EDGE_CASE_TABLES = made_up.make_edge_case_tables()


def write_tables_except(tmp_path: Path, table: str) -> Path:
    return Path(
        made_up.write_tables(
            tmp_path / "data",
            {name: rows for name, rows in EDGE_CASE_TABLES.items() if name != table},
        )
    )


def make_delivery_batches(table: str) -> list[list[tuple]]:
    """Split the table into four out-of-order batches with redelivered rows. Uploaded files are never split."""
    if table != "trip_csv_lines":
        return [
            EDGE_CASE_TABLES[table][i::4] + EDGE_CASE_TABLES[table][:9]
            for i in range(4)
        ]
    files = list(made_up.EDGE_CASE_FILES.items())
    return [
        made_up.make_csv_lines(dict(files[i::4]))
        + made_up.make_csv_lines(dict(files[:2]))
        for i in range(4)
    ]


def run_with_restarts(spark, query, table, batches, tmp_path):
    """Run the query after each input batch, injecting one crash before a commit and one after."""
    input_dir = write_tables_except(tmp_path, table)
    output_dir = str(tmp_path / "output")
    for rows, crash_point in zip(batches, (None, "before", "after", None), strict=True):
        made_up.write_file(input_dir, table, rows)
        if crash_point:
            with stopped(crash_point):
                query(spark, str(input_dir), output_dir)
        else:
            result_df = query(spark, str(input_dir), output_dir)
    return result_df


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (live.stream_csv_ingest, "trip_csv_lines", live_sql.UPLOAD_LEDGER),
        (live.stream_zone_demand, "trip_feed", live_sql.WINDOW_COUNTS),
        (live.stream_demand_hotspots, "trip_feed", live_sql.CURRENT_TOP_ZONES),
        (live.stream_request_outcomes, "trip_feed", live_sql.REQUEST_OUTCOMES),
        (live.stream_request_outcomes, "demand_requests", live_sql.REQUEST_OUTCOMES),
    ],
    ids=[
        "uploads",
        "zone demand",
        "hotspots",
        "outcomes, requests first",
        "outcomes, trips first",
    ],
)
def test_batches_are_processed_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, query, table, statement
):
    assert_matches_sql(
        run_with_restarts(spark, query, table, make_delivery_batches(table), tmp_path),
        statement,
        odd_dir,
    )


def test_predictions_are_compacted_and_consistent_with_daily_metrics(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    daily_df = run_with_restarts(
        spark,
        live.stream_surcharge_scoring,
        "trip_feed",
        make_delivery_batches("trip_feed"),
        tmp_path,
    )
    assert_matches_sql(daily_df, live_sql.DAILY_ACCURACY, odd_dir)
    predictions_df = SurchargeScorer(
        spark, str(tmp_path / "output"), load_surcharge_model(spark, odd_dir)
    ).predictions()
    expected_ids = sql_rows(odd_dir, f"SELECT trip_id FROM ({live_sql.LABELLED_FEED})")
    assert_same_rows(predictions_df.select("trip_id"), expected_ids)
    assert len(predictions_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (live.stream_zone_labels, "trip_feed", live_sql.LABELLED_FEED),
        (live.stream_request_answers, "demand_requests", live_sql.ANSWERED_REQUESTS),
    ],
    ids=["labels", "answers"],
)
def test_replayed_batch_is_appended_once(
    spark, odd_dir, tmp_path, query, table, statement
):
    input_dir = write_tables_except(tmp_path, table)
    output_dir = tmp_path / "output"
    for batch_id, rows in enumerate(make_delivery_batches(table)):
        made_up.write_file(input_dir, table, rows)
        result_df = query(spark, str(input_dir), str(output_dir))
        if batch_id == 1:
            # Simulate a crash between the sink write and the checkpoint commit.
            for name in ("1", ".1.crc"):
                (output_dir / "progress" / "commits" / name).unlink()
    assert_matches_sql(result_df, statement, odd_dir)


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (live.stream_zone_demand, "trip_feed", live_sql.WINDOW_COUNTS),
        (live.stream_zone_labels, "trip_feed", live_sql.LABELLED_FEED),
        (live.stream_surcharge_scoring, "trip_feed", live_sql.DAILY_ACCURACY),
        (live.stream_request_answers, "demand_requests", live_sql.ANSWERED_REQUESTS),
        (live.stream_request_outcomes, "demand_requests", live_sql.REQUEST_OUTCOMES),
    ],
    ids=["zone demand", "labels", "scoring", "answers", "outcomes"],
)
def test_restart_reuses_initial_model_without_retraining(
    spark, odd_dir, tmp_path, monkeypatch, query, table, statement
):
    input_dir = write_tables_except(tmp_path, table)
    output_dir = str(tmp_path / "output")
    made_up.write_file(input_dir, table, EDGE_CASE_TABLES[table][::2])
    query(spark, str(input_dir), output_dir)
    made_up.write_file(input_dir, table, EDGE_CASE_TABLES[table][1::2])
    made_up.write_file(
        input_dir, "zone_centroids", [(-9, *made_up.TAXI_RANK_POSITION[::-1])]
    )
    made_up.write_file(input_dir, "surcharge_weights", [(9, -1.0, 0.0, 50.0, 0.0)])
    monkeypatch.setattr(
        live,
        "recorded_demand",
        lambda *_: pytest.fail("the recorded trips were read again"),
    )
    assert_matches_sql(query(spark, str(input_dir), output_dir), statement, odd_dir)


def test_request_outcomes_raises_without_training_trips(spark, tmp_path):
    input_dir = made_up.write_tables(tmp_path, EDGE_CASE_TABLES | {"trip_records": []})
    with pytest.raises(InputError, match="no usable training trip"):
        live.stream_request_outcomes(spark, input_dir)


def test_every_trip_is_either_labelled_or_quarantined(spark, odd_dir, tmp_path):
    job = ZoneLabeller(spark, str(tmp_path), stored_zones(spark, odd_dir))
    job.catch_up(stream_table(spark, odd_dir, "trip_feed", files_per_batch=1))
    invalid_trips_sql = f"""
    SELECT DISTINCT trip_id, if(lpep_pickup_datetime IS NULL, 'no_time', 'no_position')
    FROM trip_feed ANTI JOIN ({live_sql.LABELLED_FEED}) USING (trip_id)"""
    assert_same_rows(
        job.quarantine().select("trip_id", "reason"),
        sql_rows(odd_dir, invalid_trips_sql),
    )


def test_running_job_processes_new_files_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    input_dir = write_tables_except(tmp_path, "trip_feed")
    original_conf = spark.conf.getAll
    made_up.write_file(input_dir, "trip_feed", [])
    job = ZoneDemandCounter(
        spark, str(tmp_path / "output"), stored_zones(spark, odd_dir)
    )
    query = job.start(
        stream_table(spark, str(input_dir), "trip_feed"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        made_up.write_file(input_dir, "trip_feed", EDGE_CASE_TABLES["trip_feed"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.counts(), live_sql.WINDOW_COUNTS, odd_dir)
    assert spark.conf.getAll == original_conf


def test_most_duplicates_are_dropped_before_state_store(spark, odd_dir, tmp_path):
    noon = datetime(2024, 4, 1, 12)
    made_up.write_file(tmp_path, "trip_feed", [(1, noon, noon, 0.0, 0.0, 0.3)] * 50_000)
    job = ZoneDemandCounter(
        spark, str(tmp_path / "output"), stored_zones(spark, odd_dir)
    )
    query = job.start(stream_table(spark, str(tmp_path), "trip_feed"))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.customMetrics["numDroppedDuplicateRows"] < 10
        and state_operator.customMetrics["rocksdbPutCount"] == 1
    )
    assert job.counts().first().n_trips == 1


@pytest.mark.parametrize(
    "remember_for, appended",
    [("1 hour", [1, 2, 3, 4]), ("1 millisecond", [1, 1, 2, 3, 4])],
)
def test_bounded_state_evicts_expired_ids_without_dropping_late_trips(
    spark, odd_dir, tmp_path, remember_for, appended
):
    job = ZoneLabeller(spark, str(tmp_path / "output"), stored_zones(spark, odd_dir))
    for trip_id, year in [(1, 2087), (2, 2024), (3, 2001), (4, 1969), (1, 2087)]:
        event_time = datetime(year, 1, 1)
        made_up.write_file(
            tmp_path, "trip_feed", [(trip_id, event_time, event_time, 0.0, 0.0, 0.3)]
        )
        job.catch_up(stream_table(spark, str(tmp_path), "trip_feed"), remember_for)
    assert sorted(row.trip_id for row in job.labelled().collect()) == appended


def test_zone_centroids_update_once_per_day(spark, data_dir):
    assert_same_rows(
        live.stream_zone_tracking(spark, data_dir),
        brute_force.compute_daily_zones(data_dir),
    )


@pytest.mark.parametrize("in_order", [True, False], ids=["in order", "out of order"])
def test_zone_tracking_is_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path, in_order
):
    feed = sorted(EDGE_CASE_TABLES["trip_feed"], key=lambda row: row[1])
    batches = (
        [feed[:40], feed[40:70], feed[70:250] + feed[:9], feed[250:]]
        if in_order
        else make_delivery_batches("trip_feed")
    )
    expected = brute_force.compute_daily_zones(odd_dir)
    assert_same_rows(
        run_with_restarts(
            spark, live.stream_zone_tracking, "trip_feed", batches, tmp_path
        ),
        expected,
    )
    saved_map = ZoneTracker(
        spark, str(tmp_path / "output"), stored_zones(spark, odd_dir)
    ).zone_map(date(2024, 3, 10))
    assert saved_map.centres.tolist() == [
        list(row[3:]) for row in expected if row[0] == date(2024, 3, 10)
    ]


def test_zone_tracking_retains_points_for_recent_days_only(spark, odd_dir, tmp_path):
    job = ZoneTracker(
        spark, str(tmp_path / "output"), stored_zones(spark, odd_dir), redo_days=2
    )
    made_up.write_file(tmp_path, "trip_feed", EDGE_CASE_TABLES["trip_feed"])
    job.catch_up(stream_table(spark, str(tmp_path), "trip_feed"))
    assert job.tables.latest().partitions("points") == ["2024-03-11", "2024-03-12"]
    made_up.write_file(
        tmp_path,
        "trip_feed",
        [(1, datetime(2024, 3, 9), datetime(2024, 3, 9), 0.0, 0.0, 0.3)],
    )
    with pytest.raises(Exception, match="out of order"):
        job.catch_up(stream_table(spark, str(tmp_path), "trip_feed"))
    assert_same_rows(job.daily_maps(), brute_force.compute_daily_zones(odd_dir))


def load_labelled_feed(data_dir):
    rows = sql_rows(
        data_dir,
        """SELECT pickup_longitude, pickup_latitude, hour(lpep_pickup_datetime) + minute(lpep_pickup_datetime) / 60,
           improvement_surcharge
        FROM (SELECT DISTINCT * FROM trip_feed)""",
    )
    matrix = np.array(rows, dtype=float)
    return np.hsplit(matrix[np.isfinite(matrix).all(axis=1)], [3])


def test_incremental_training_approximates_full_batch_fit(spark, sample_dir, tmp_path):
    feed = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/trip_feed.parquet").to_pylist()
    ]
    input_dir = made_up.write_tables(tmp_path / "data", {"trip_feed": feed}, files=6)
    job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "output"), load_surcharge_model(spark, sample_dir)
    )
    job.catch_up(stream_table(spark, input_dir, "trip_feed", files_per_batch=1))
    features, labels = load_labelled_feed(input_dir)
    assert job.updates().count() == 6 * 3
    for initial, updated in zip(
        job.first_model.classes, job.model().classes, strict=True
    ):
        is_positive = labels[:, 0] == initial.class_value
        loss_before, loss_after = (
            brute_force.mean_loss(features, is_positive, m.weights[:3])
            for m in (initial, updated)
        )
        assert loss_after < min(
            loss_before, 1.001 * brute_force.compute_min_loss(features, is_positive)
        )


def test_incremental_training_uses_each_trip_once_across_restarts(
    spark, odd_dir, tmp_path
):
    updates_df = run_with_restarts(
        spark,
        live.stream_surcharge_learning,
        "trip_feed",
        make_delivery_batches("trip_feed"),
        tmp_path,
    )
    assert sum(row.n_trips for row in updates_df.collect()) == 3 * len(
        load_labelled_feed(odd_dir)[0]
    )
    # The second crash occurred during a batch replay, so the last two deliveries formed one micro-batch.
    first, second, third, fourth = make_delivery_batches("trip_feed")
    baseline_job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "unbroken"), load_surcharge_model(spark, odd_dir)
    )
    for rows in (first, second, third + fourth):
        made_up.write_file(tmp_path / "again", "trip_feed", rows)
        baseline_job.catch_up(stream_table(spark, str(tmp_path / "again"), "trip_feed"))
    np.testing.assert_allclose(
        sorted(updates_df.collect()),
        sorted(baseline_job.updates().collect()),
        rtol=1e-5,
    )
    restarted_job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "output"), load_surcharge_model(spark, odd_dir)
    )
    assert restarted_job.model().classes == [
        row[1:7] for row in sorted(updates_df.collect())[-3:]
    ]


def test_batch_loss_is_reported_before_and_after_update(spark, odd_dir):
    features, labels = load_labelled_feed(odd_dir)
    updates = sorted(live.stream_surcharge_learning(spark, odd_dir).collect())
    for row, initial in zip(
        updates, load_surcharge_model(spark, odd_dir).classes, strict=True
    ):
        assert (row.batch_loss, row.fitted_loss) == tuple(
            pytest.approx(
                brute_force.mean_loss(
                    features, labels[:, 0] == row.class_value, weights
                )
            )
            for weights in (initial.weights[:3], (row.w_lon, row.w_lat, row.w_hours))
        )


def test_incremental_training_finds_decision_boundary_within_small_area(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(3)
    noon = datetime(2024, 4, 1, 12)
    points = rng.normal((-73.99, 40.75), 0.015, (20_000, 2))
    is_billed = rng.random(20_000) < 1 / (
        1 + np.exp(-points @ (100, 100 * 73.99 / 40.75))
    )
    feed = [
        (n, noon, noon.replace(hour=n % 23), *points[n], 0.3 * is_billed[n])
        for n in range(20_000)
    ]
    input_dir = made_up.write_tables(tmp_path / "data", {"trip_feed": feed}, files=4)
    job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "output"), load_surcharge_model(spark, sample_dir)
    )
    job.catch_up(stream_table(spark, input_dir, "trip_feed", files_per_batch=1))
    features, labels = load_labelled_feed(input_dir)
    final_loss = brute_force.mean_loss(
        features, labels[:, 0] == 0.3, job.model().classes[0].weights[:3]
    )
    assert final_loss <= 1.01 * brute_force.compute_min_loss(
        features, labels[:, 0] == 0.3
    )


def test_small_batch_does_not_degrade_initial_model(spark, sample_dir, tmp_path):
    feed = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/trip_feed.parquet").to_pylist()
    ]
    made_up.write_file(tmp_path, "trip_feed", feed[:20])
    job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "output"), load_surcharge_model(spark, sample_dir)
    )
    job.catch_up(stream_table(spark, str(tmp_path), "trip_feed"))
    features, labels = load_labelled_feed(sample_dir)
    for models in zip(job.first_model.classes, job.model().classes, strict=True):
        is_positive = labels[:, 0] == models[0].class_value
        loss_before, loss_after = (
            brute_force.mean_loss(features, is_positive, m.weights[:3]) for m in models
        )
        assert loss_after <= 1.05 * loss_before


@pytest.mark.parametrize("retention, is_billed", [(1.0, True), (0.1, False)])
def test_low_retention_adapts_to_concept_drift(spark, tmp_path, retention, is_billed):
    noon = datetime(2024, 4, 1, 12)
    job = IncrementalSurchargeTrainer(
        spark, str(tmp_path / "out"), build_constant_model(0.3), retention
    )
    for trip_ids, amount in [(range(60), 0.3), (range(60, 90), 0.0)]:
        made_up.write_file(
            tmp_path,
            "trip_feed",
            [(trip_id, noon, noon, 0.0, 0.0, amount) for trip_id in trip_ids],
        )
        job.catch_up(stream_table(spark, str(tmp_path), "trip_feed"))
    assert (job.model().classes[0].w_hours > 0) == is_billed


def test_empty_feed_produces_no_model_updates(spark, sparse_dir):
    assert live.stream_surcharge_learning(spark, sparse_dir).isEmpty()
