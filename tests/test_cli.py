"""End-to-end tests of the CLI commands on synthetic CSV files."""

from pathlib import Path

import pytest

from kerbside.cli import main, get_query_registry


@pytest.fixture
def trip_file(spark, tmp_path):
    """Write trips from three taxi ranks. The second is busiest on Friday evenings; 03:00 trips have no surcharge."""
    trips = [("2016-06-06 03:00", -73.7, 0)] + [
        ("2016-06-03 18:30", -73.8, 0.3),
        ("2016-06-04 12:00", -73.9, -0.3),
    ]
    trips += [trips[0]] * 9 + [trips[1]] * 8
    lines = [
        f"{vendor},{time}:00,{lon},40.7,{amount}"
        for vendor, (time, lon, amount) in enumerate(trips)
    ]
    path = tmp_path / "trips.csv"
    header = "VendorID,lpep_pickup_datetime,Pickup_longitude,Pickup_latitude,improvement_surcharge"
    path.write_text("\n".join([header, *lines]))
    return str(path)


def test_hotspots(trip_file, capsys):
    main(["hotspots", trip_file, "10", "Friday", "--zones", "3"])
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "Busiest zones: [2]",
        "Top three zones: [2, 1, 3]",
    ]


def test_evaluate_with_fixed_split_sizes(trip_file, capsys):
    main(
        [
            "evaluate",
            trip_file,
            "--zones",
            "3",
            "--train-rows",
            "14",
            "--test-rows",
            "5",
            "--alphas",
            "0.2",
        ]
    )
    assert "|0.2|14|5|5|100.0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_train_then_score(trip_file, tmp_path, capsys, solver):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "pairs")
    main(["train", trip_file, model_path, "--year-first", "--solver", solver])
    main(["score", trip_file, output_path, "--year-first", "--model", model_path])
    assert capsys.readouterr().out.splitlines()[-1] == "Accuracy in percent: 100.0"


def test_score_with_fixed_weights(trip_file, tmp_path, capsys):
    main(["score", trip_file, str(tmp_path / "pairs"), "--year-first"])
    assert capsys.readouterr().out.splitlines() == ["Accuracy in percent: 45.0"]


@pytest.mark.usefixtures("trip_file")
def test_load_is_idempotent(tmp_path, tmp_path_factory, capsys):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for _ in range(2):
        main(["load", str(tmp_path), tables_dir])
        assert capsys.readouterr().out.replace(" ", "").count("/trips.csv|20|0|") == 1


def test_load_ingests_same_filename_from_different_directories(
    trip_file, tmp_path_factory, capsys
):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    lines = Path(trip_file).read_text().splitlines()
    for n_trips in (3, 7):
        upload_dir = tmp_path_factory.mktemp("uploads")
        (upload_dir / "trips.csv").write_text("\n".join(lines[: n_trips + 1]))
        main(["load", str(upload_dir), tables_dir])
        stdout = capsys.readouterr().out.replace(" ", "")
    assert "/trips.csv|3|0|" in stdout and "/trips.csv|7|0|" in stdout


@pytest.mark.usefixtures("trip_file")
@pytest.mark.parametrize(
    "command, source, target, complaint",
    [
        ("score", "trips.csv", "", "already exists"),
        ("train", "trips.csv", "", "already exists"),
        ("train", "trips.csv", "model", "no usable row"),
        ("train", "absent.csv", "model", "does not exist"),
    ],
)
def test_user_errors_exit_with_clear_message(
    tmp_path, capsys, command, source, target, complaint
):
    with pytest.raises(SystemExit, match="1"):
        main([command, str(tmp_path / source), str(tmp_path / target)])
    assert complaint in capsys.readouterr().err


def test_query_saves_results(spark, sparse_dir, tmp_path):
    main(
        [
            "query",
            "zone_fit",
            sparse_dir,
            "--output",
            str(tmp_path / "map"),
            "--save-as",
            str(tmp_path / "rows"),
        ]
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("map", "rows")
    ] == [3, 3]


def test_query_accepts_parameters_as_options(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "zone_seed_sample",
            odd_dir,
            "--k",
            "6",
            "--seed",
            "3",
            "--save-as",
            str(tmp_path / "seeds"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "seeds")).count() == 6


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_query_registry()) <= set(capsys.readouterr().out.split())
