"""Tests for incremental loads, correction merges and repeated queries on stored tables."""

from contextlib import nullcontext
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from kerbside import DemandModel, ZoneMap
from kerbside.jobs.corrected_model import CorrectedDemandModel
from kerbside.jobs.upload_tables import UploadTables
from kerbside.jobs.zoned_table import ZonedTripTable
from kerbside.jobs.zoned_view import count_zone_trips, zoned_view
from kerbside.operators import lookup_join
from kerbside.operators.features import with_slot_and_day
from kerbside.plans import demand_sql, live, live_sql, trips_sql, zones_sql
from kerbside.plans.inputs import recorded_pickups, stored_zones
from kerbside.sources import versioned
from kerbside.sources.tables import read_table
from tests.support import made_up
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import stopped
from tests.support.plans import get_executed_plan


@pytest.mark.parametrize(
    "limit",
    [lookup_join.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast headers", "salted headers"],
)
def test_file_load_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(lookup_join, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup_join, "ROWS_PER_SALT", 4)
    tables = UploadTables(spark, str(tmp_path))
    lines_df = read_table(spark, odd_dir, "trip_csv_lines")
    tables.load(lines_df.filter("file_name = 'reordered.csv'"))
    with stopped("before"):
        tables.load(lines_df)
    assert (
        tables.trips().count(),
        tables.quarantine().count(),
        tables.ledger().count(),
    ) == (2, 0, 1)
    tables.load(lines_df)
    tables.load(lines_df)
    assert_matches_sql(tables.trips(), trips_sql.ACCEPTED_LINES, odd_dir)
    assert_matches_sql(tables.quarantine(), trips_sql.REJECTED_LINES, odd_dir)
    assert_matches_sql(tables.ledger(), live_sql.UPLOAD_LEDGER, odd_dir)


def test_backlog_loads_in_batches_without_rewriting_ledger_rows(
    spark, odd_dir, tmp_path
):
    with stopped("after"):
        live.stream_csv_ingest(spark, odd_dir, str(tmp_path), lines_per_batch=30)
    assert (
        0
        < UploadTables(spark, str(tmp_path / "tables")).ledger().count()
        < len(made_up.EDGE_CASE_FILES)
    )
    ledger_df = live.stream_csv_ingest(
        spark, odd_dir, str(tmp_path), lines_per_batch=30
    )
    assert_matches_sql(ledger_df, live_sql.UPLOAD_LEDGER, odd_dir)
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "tables" / "ledger").rglob("*.parquet")
    )
    assert rows_written == ledger_df.count()


def test_ledger_files_are_compacted_across_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    tables = UploadTables(spark, str(tmp_path))
    for name in "abcde":
        tables.load(
            made_up.create_table_df(spark, "trip_csv_lines", [(name, 1, "header")])
        )
    assert_same_rows(tables.ledger().select("file_name"), "abcde")
    assert len(tables.ledger().inputFiles()) == 2


@pytest.mark.parametrize(
    "merge_below, n_folders", [(4, 1), (3, 4)], ids=["small loads", "large loads"]
)
def test_only_small_loads_are_compacted(
    spark, tmp_path, monkeypatch, merge_below, n_folders
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    csv_lines = [
        "lpep_pickup_datetime,pickup_longitude,pickup_latitude",
        "2024-03-01 10:00:00,-73.9,40.7",
        "cut off",
    ]
    tables = UploadTables(spark, str(tmp_path))
    for name in "abcd":
        rows = [(name, line_no, text) for line_no, text in enumerate(csv_lines, 1)]
        tables.load(
            made_up.create_table_df(spark, "trip_csv_lines", rows),
            merge_below=merge_below,
        )
    for df, line_no in [(tables.trips(), 2), (tables.quarantine(), 3)]:
        assert_same_rows(
            df.select("file_name", "line_no"), [(name, line_no) for name in "abcd"]
        )
        assert len({path.rpartition("/")[0] for path in df.inputFiles()}) == n_folders


@pytest.fixture
def zoned_table(spark, odd_dir, tmp_path):
    table = ZonedTripTable(spark, str(tmp_path))
    table.create(
        read_table(spark, odd_dir, "trip_records"),
        stored_zones(spark, odd_dir),
        trips_per_block=200,
    )
    return table


def test_merge_handles_duplicate_and_out_of_order_corrections(
    spark, odd_dir, zoned_table
):
    corrections_df = read_table(spark, odd_dir, "trip_corrections")
    for days in ("3", "1", "2, 3", "1"):
        zoned_table.merge(corrections_df.filter(f"day(issued_at) IN ({days})"))
    assert_matches_sql(zoned_table.read(), zones_sql.CORRECTED_TRIPS, odd_dir)


def test_failed_merge_leaves_table_unchanged_and_retry_succeeds(
    spark, odd_dir, zoned_table
):
    corrections_df = read_table(spark, odd_dir, "trip_corrections")
    original_rows = zoned_table.read().collect()
    with stopped("before"):
        zoned_table.merge(corrections_df)
    assert_same_rows(zoned_table.read(), original_rows)
    zoned_table.merge(corrections_df)
    assert_matches_sql(zoned_table.read(), zones_sql.CORRECTED_TRIPS, odd_dir)


def list_trip_files(base_dir):
    return {
        path
        for table in ("trips", "changes")
        for path in (base_dir / table).glob("*/part=*/*.parquet")
    }


def test_merge_writes_only_changes_until_partition_needs_compaction(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    ts = datetime(2024, 3, 1)
    table = ZonedTripTable(session, str(tmp_path))
    trips = [
        (trip_id, 1, ts, 0.0, 0.0, 0.3, 1, 1.0, 5.0, None) for trip_id in range(2000)
    ]
    table.create(
        made_up.create_table_df(session, "trip_records", trips).repartition(16),
        ZoneMap.numbered([(0, 0)]),
        100,
    )
    assert len(list_trip_files(tmp_path)) == 20

    def merge_and_list_new_files(trip_ids):
        corrections = [(n, n, ts, False, ts, 1.0, 1.0) for n in trip_ids]
        existing_files = list_trip_files(tmp_path)
        table.merge(
            made_up.create_table_df(
                session, "trip_corrections", corrections
            ).repartition(16)
        )
        new_files = list_trip_files(tmp_path) - existing_files
        return sorted(
            (path.parts[-4], path.parts[-2], pq.read_metadata(path).num_rows)
            for path in new_files
        )

    assert merge_and_list_new_files(range(0, 2000, 10)) == sorted(
        ("changes", f"part={partition}", 10) for partition in range(20)
    )
    assert merge_and_list_new_files(range(0, 2000, 10)) == []
    assert merge_and_list_new_files(range(300, 320)) == [
        ("changes", "part=3", 18),
        ("trips", "part=3", 100),
    ]
    assert {
        partition for _, partition, _ in merge_and_list_new_files([-1, 2050, 2950])
    } == {"part=-1", "part=20", "part=29"}
    assert (
        table.read().count() == 2003 and table.read().filter("lat = 1").count() == 221
    )


@pytest.mark.parametrize(
    "compact_share", [0.0, 100.0], ids=["compacted", "never compacted"]
)
def test_demand_model_handles_out_of_order_corrections_and_crashes(
    spark, odd_dir, tmp_path, compact_share
):
    model = CorrectedDemandModel(spark, str(tmp_path))
    corrections_df = read_table(spark, odd_dir, "trip_corrections")
    model.create(
        read_table(spark, odd_dir, "trip_records"),
        stored_zones(spark, odd_dir),
        trips_per_block=200,
    )
    for days, crash_point in [
        ("2", None),
        ("3", "before"),
        ("1, 2", None),
        ("3", "after"),
        ("1, 3", None),
    ]:
        with stopped(crash_point) if crash_point else nullcontext():
            model.merge(
                corrections_df.filter(f"day(issued_at) IN ({days})"), compact_share
            )
    assert_matches_sql(model.counts(), demand_sql.CORRECTED_COUNTS, odd_dir)
    assert_matches_sql(model.read(), zones_sql.CORRECTED_TRIPS, odd_dir)
    refitted_model = DemandModel.fit(
        with_slot_and_day(model.read()), stored_zones(spark, odd_dir)
    )
    assert_same_rows(model.model().counts(), refitted_model.counts().collect())


def test_zoned_view_is_cached_safe_from_sql_injection_and_dropped_on_exit(
    spark, odd_dir
):
    with zoned_view(
        recorded_pickups(spark, odd_dir), stored_zones(spark, odd_dir)
    ) as view:
        # Simulate a SQL injection attempt.
        counts_df = count_zone_trips(spark, view, 10, "Friday' OR '1' = '1")
        assert {row.n_on_weekday for row in counts_df.collect()} == {0}
        weekday_count_df = spark.sql(f"SELECT count(DISTINCT weekday) FROM {view}")
        assert weekday_count_df.first() == (7,)
        assert "InMemoryRelation" in get_executed_plan(weekday_count_df)
    assert not spark.catalog.tableExists(view)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
