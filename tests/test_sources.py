"""Tests for trip files, prediction text files, row IDs and versioned tables. All CSV data is synthetic."""

import math
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kerbside import InputError
from kerbside.jobs.demand import load_trips
from kerbside.operators.features import PICKUP_COLUMNS
from kerbside.plans import trips
from kerbside.sources import versioned
from kerbside.sources.prediction_text import read_prediction_text, write_prediction_text
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.scratch import get_scratch_dir
from kerbside.sources.tables import create_local_df, read_table
from kerbside.sources.trip_files import read_numbered_lines, read_trips
from kerbside.sources.versioned import VersionedTables
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped
from tests.support.plans import get_executed_plan, recorded_plans

HEADER = "Pickup_latitude,LPEP_PICKUP_DATETIME,Pickup_longitude"
PREDICTIONS_SCHEMA = "actual double, predicted double"


def write(directory, **files):
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(directory)


def read(spark, directory, schema=TABLE_SCHEMAS["trip_records"], **files):
    return read_trips(spark, write(directory, **files), schema, PICKUP_COLUMNS)


def test_columns_are_matched_by_name_and_cast_to_schema(spark, tmp_path):
    lines = [
        f"{HEADER},Trip_ID,Driver_note,Vendor",
        '40.7,2024-03-10 02:30:00,NaN,9,"say ""hi"", twice",7',
        'N/A,3/1/2024 8:15,-Infinity,8,"",',
        "0,2024-03-01,0,7, a\\b ,",
        ",,,6,,",
    ]
    assert_same_rows(
        read(spark, tmp_path, trips=lines),
        [
            (40.7, datetime(2024, 3, 10, 2, 30), math.nan, 9, 'say "hi", twice', "7"),
            (None, datetime(2024, 3, 1, 8, 15), -math.inf, 8, "", None),
            (0.0, None, 0.0, 7, " a\\b ", None),
            (None, None, None, 6, None, None),
        ],
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    inferred_df = read(
        spark,
        tmp_path,
        None,
        trips=[f"{HEADER},trip_id", "40.7,2024-03-10 02:30:00,-73.9,1"],
    )
    assert inferred_df.collect() == [(40.7, datetime(2024, 3, 10, 2, 30), -73.9, 1)]


@pytest.fixture
def small_blocks(spark):
    """Return a session that uses small input splits and packs splits from different files into one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def test_csv_files_without_ids_are_assigned_ids_in_file_order(small_blocks, tmp_path):
    def make_lines(start, stop):
        return [HEADER, *(f"{lat},2024-03-01 08:15:00,0" for lat in range(start, stop))]

    with recorded_plans(small_blocks) as plans:
        trips_df = load_trips(
            small_blocks,
            write(
                tmp_path,
                a=make_lines(0, 5),
                b=make_lines(5, 900),
                c=make_lines(900, 950),
            ),
        )
    assert not any(
        "hashpartitioning" in plan for plan in plans
    ) and "Join" not in get_executed_plan(trips_df)
    # Spark computes different input splits when executors are added or removed.
    small_blocks.conf.set("spark.sql.files.maxPartitionBytes", 2500)
    lat_by_id = dict(trips_df.select("trip_id", "pickup_latitude").collect())
    assert [lat_by_id[trip_id] for trip_id in sorted(lat_by_id)] == list(range(950))
    assert set(trips_df.filter("pickup_latitude > 400").collect()) <= set(
        trips_df.collect()
    )


def test_parquet_files_without_ids_are_assigned_ids_in_file_order(spark, tmp_path):
    (input_dir := tmp_path / "trips.parquet").mkdir()
    for name, lats in {"b 5%": range(3, 4000), "a": range(3)}.items():
        pq.write_table(
            pa.table(dict.fromkeys(PICKUP_COLUMNS, lats)),
            input_dir / name,
            row_group_size=500,
        )
    lat_by_id = dict(
        load_trips(spark, str(input_dir)).select("trip_id", "pickup_latitude").collect()
    )
    assert [lat_by_id[trip_id] for trip_id in sorted(lat_by_id)] == list(range(4000))


def test_read_numbered_lines_preserves_path_line_number_and_text(
    small_blocks, tmp_path
):
    files = {
        name: lines * 9
        for name, lines in made_up.EDGE_CASE_FILES.items()
        if None not in lines
    } | {"a+b 5%.csv": [""]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    lines_by_path = {f"file:{tmp_path / name}": lines for name, lines in files.items()}
    assert_same_rows(
        read_numbered_lines(small_blocks, str(tmp_path)),
        made_up.make_csv_lines(lines_by_path),
    )


def test_malformed_trip_id_raises_instead_of_being_dropped_by_split(spark, tmp_path):
    input_dir = write(
        tmp_path,
        trips=[f"{HEADER},trip_id", "1,3/1/2024 8:15,2,7", "1,3/1/2024 8:15,2,A8"],
    )
    with pytest.raises(InputError, match="trip_id"):
        load_trips(spark, input_dir)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(InputError, match="pickup_longitude"):
        read(spark, tmp_path, trips=["Pickup_latitude,lpep_pickup_datetime"])


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    reordered_lines = ["Pickup_longitude,LPEP_PICKUP_DATETIME,Pickup_latitude", "1,,2"]
    with pytest.raises(Exception, match="header does not conform"):
        read(spark, tmp_path, a=[HEADER, "2,,1"], b=reordered_lines).collect()


def test_prediction_text_round_trips_non_null_pairs(spark, tmp_path):
    pairs = [(0.3, -0.3), (0.0, 0.0), (-1.0, 0.3), (0.3, 0.3)]
    path = str(tmp_path / "out")
    assert (
        write_prediction_text(
            create_local_df(
                spark, [*pairs, (None, 0.3), (0.3, None)], PREDICTIONS_SCHEMA
            ),
            path,
        )
        == 50.0
    )
    assert_same_rows(
        spark.read.text(path),
        zip(["[0.3, -0.3]", "[0.0, 0.0]", "[-1.0, 0.3]", "[0.3, 0.3]"]),
    )
    assert_same_rows(read_prediction_text(spark, path), pairs)


def test_write_prediction_text_rejects_existing_dir_and_returns_none_when_empty(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_prediction_text(
            create_local_df(spark, [(0.3, 0.3)], PREDICTIONS_SCHEMA), str(tmp_path)
        )
    assert (
        write_prediction_text(
            create_local_df(spark, [], PREDICTIONS_SCHEMA), str(tmp_path / "out")
        )
        is None
    )


def test_row_id_is_unique_and_appended_as_last_column(spark, data_dir):
    with_ids_df = trips.trip_row_ids(spark, data_dir)
    feed_rows = read_table(spark, data_dir, "trip_feed").collect()
    assert_same_rows(with_ids_df.drop("row_id"), feed_rows)
    self_joined_df = (
        with_ids_df.select("row_id").repartition(3).join(with_ids_df, "row_id")
    )
    assert_same_rows(self_joined_df, with_ids_df.collect())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_dir(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session({}))


@pytest.fixture
def tables(spark, tmp_path):
    return VersionedTables(
        spark, str(tmp_path), {"numbers": "id bigint", "log": "id bigint"}
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_overwrites_only_written_partitions(spark, tables):
    for df in (spark.range(6), spark.range(9, 10)):
        with tables.update() as txn:
            txn.replace("numbers", df, col("id") % 3)
            txn.append("log", df)
    assert ids(tables.latest().read("numbers")) == [1, 2, 4, 5, 9]
    assert ids(tables.latest().read("numbers", [0, 1, 7])) == [1, 4, 9]
    assert ids(tables.latest().read("log")) == [0, 1, 2, 3, 4, 5, 9]
    assert ids(tables.version(1).read("numbers")) == [0, 1, 2, 3, 4, 5]


def test_manifest_size_is_bounded_across_appends(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LISTED_FOLDERS", 3)
    for i in range(9):
        with tables.update() as txn:
            txn.append("log", spark.range(i, i + 1, numPartitions=1))
    assert ids(tables.latest().read("log")) == list(range(9))
    assert (
        max(
            manifest.read_text().count("log/")
            for manifest in (tmp_path / "_versions").glob("0*.json")
        )
        == 3
    )


def test_crash_before_commit_leaves_tables_unchanged(spark, tables):
    with stopped("before"), tables.update() as txn:
        txn.replace("numbers", spark.range(3))
        txn.notes["done"] = True
    assert (ids(tables.latest().read("numbers")), tables.latest().notes) == ([], {})


def test_latest_returns_most_recent_version(tables):
    for version in range(1, 20):
        with tables.update() as txn:
            txn.notes["number"] = version
        assert tables.latest().notes == {"number": version}


def test_second_concurrent_commit_fails(tables):
    with pytest.raises(
        FileExistsError
    ), tables.update() as slow_txn, tables.update() as fast_txn:
        slow_txn.notes["writer"], fast_txn.notes["writer"] = "slower", "faster"
    assert tables.latest().notes == {"writer": "faster"}
