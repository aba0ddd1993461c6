"""Command-line interface: `python -m kerbside COMMAND ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import InputError, ModelError
from kerbside.functions.clock import SLOTS, WEEKDAYS
from kerbside.jobs.demand import evaluate_demand, find_hotspots
from kerbside.jobs.surcharge import SOLVERS, score_surcharges, train_surcharges
from kerbside.jobs.upload_tables import UploadTables
from kerbside.operators.demand_model import ALPHA, ALPHAS, TOP_ZONES
from kerbside.operators.kmeans import DEFAULT_ITERATIONS, DEFAULT_NUM_ZONES
from kerbside.plans import demand, estimates, live, surcharge, trips, zones
from kerbside.session import build_session
from kerbside.sources.schemas import SURCHARGE_EXPORT_SCHEMA, TABLE_SCHEMAS
from kerbside.sources.trip_files import read_numbered_lines

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, print an error message and exit with code 1."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        options.pop("run")(build_session(), **options)
    except (InputError, ModelError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries, keyed by function name."""
    return {
        name: function
        for module in (trips, zones, demand, surcharge, estimates, live)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _hotspots(spark: SparkSession, **options) -> None:
    ranking = find_hotspots(spark, **options)
    top_zones = ranking.collect()
    _show(ranking)
    print("Busiest zones:", [row.zone_id for row in top_zones if row.is_best])
    print("Top three zones:", [row.zone_id for row in top_zones[:TOP_ZONES]])


def _evaluate(spark: SparkSession, **options) -> None:
    _show(evaluate_demand(spark, **options).orderBy("alpha"))


def _train(spark: SparkSession, **options) -> None:
    _show(train_surcharges(spark, **options).orderBy("class_index"))


def _score(spark: SparkSession, **options) -> None:
    print("Accuracy in percent:", score_surcharges(spark, **options).accuracy_pct)


def _load(spark: SparkSession, upload_folder: str, tables_folder: str) -> None:
    tables = UploadTables(spark, tables_folder)
    tables.load(read_numbered_lines(spark, upload_folder))
    tables.ledger().orderBy("file_name").show(_MAX_DISPLAY_ROWS, truncate=False)


def _query(
    spark: SparkSession, query: Callable[..., DataFrame], save_as: str | None, **options
) -> None:
    result = query(spark, **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        _show(result)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Taxi pickup analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        return command

    _add_demand_arguments(
        add_command(
            "hotspots",
            _hotspots,
            "fit zones and name the busiest for a slot and weekday",
        ),
        add_command(
            "evaluate", _evaluate, "measure the demand model on held-out trips"
        ),
    )
    _add_surcharge_arguments(
        add_command("train", _train, "train and save the surcharge model"),
        add_command("score", _score, "predict surcharges and write the pairs as text"),
    )
    load = add_command(
        "load",
        _load,
        "load uploaded CSV files of differing layouts, and quarantine bad lines",
    )
    load.add_argument("upload_folder")
    load.add_argument(
        "tables_folder",
        help="where trips, quarantine and ledger are kept; known files are skipped",
    )
    _add_query_subcommands(add_command("query", _query, "run a ready-made query"))
    return parser


def _add_input_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "input_path", help="CSV files with a header, or a path ending in .parquet"
    )
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )


def _add_demand_arguments(
    hotspots: argparse.ArgumentParser, evaluate: argparse.ArgumentParser
) -> None:
    for command in (hotspots, evaluate):
        _add_input_arguments(command)
        command.add_argument(
            "--zones",
            dest="k",
            type=int,
            default=DEFAULT_NUM_ZONES,
            help="number of zones",
        )
        command.add_argument(
            "--iterations",
            type=int,
            default=DEFAULT_ITERATIONS,
            help="k-means iterations",
        )
    hotspots.add_argument(
        "time_slot", type=int, choices=SLOTS, help="two-hour slot; 1 starts at midnight"
    )
    hotspots.add_argument("weekday", choices=WEEKDAYS)
    hotspots.add_argument("--alpha", type=float, default=ALPHA, help="smoothing value")
    evaluate.add_argument(
        "--train-rows", type=int, help="train on this many rows instead of four fifths"
    )
    evaluate.add_argument(
        "--test-rows", type=int, help="test on this many rows instead of all the rest"
    )
    evaluate.add_argument(
        "--alphas",
        type=float,
        nargs="+",
        default=ALPHAS,
        help="smoothing values to compare",
    )


def _add_surcharge_arguments(
    train: argparse.ArgumentParser, score: argparse.ArgumentParser
) -> None:
    for command in (train, score):
        _add_input_arguments(command)
        command.add_argument(
            "--year-first",
            dest="schema",
            action="store_const",
            const=TABLE_SCHEMAS["trip_records"],
            default=SURCHARGE_EXPORT_SCHEMA,
            help="also accept times like 2024-02-05 18:30:00",
        )
    train.add_argument("model_path", help="new folder for the model")
    train.add_argument("--solver", choices=SOLVERS, default="newton")
    score.add_argument("output_folder", help="new folder for the text lines")
    score.add_argument(
        "--model",
        dest="model_path",
        help="a saved model; without it the fixed weights are used",
    )


def _add_query_subcommands(parent: argparse.ArgumentParser) -> None:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    for name, query in get_query_registry().items():
        docstring = inspect.getdoc(query)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder of Parquet tables")
        command.add_argument(
            "--save-as",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        _add_query_options(command, query)


def _add_query_options(
    command: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each optional query parameter. Parameters that default to None are folder paths."""
    for name, parameter in inspect.signature(query).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is None:
            command.add_argument(
                flag,
                metavar="FOLDER",
                help="default: a new folder under spark.checkpoint.dir",
            )
        elif isinstance(default, tuple):
            command.add_argument(
                flag,
                type=type(default[0]),
                nargs="+",
                default=default,
                help=f"default: {default}",
            )
        elif default is not parameter.empty:
            command.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
