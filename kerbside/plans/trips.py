"""Trip ingestion, validation and feature preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.functions.logistic import one_vs_rest_label
from kerbside.jobs.upload_tables import QUARANTINE_COLUMNS, UploadTables
from kerbside.operators.features import (
    build_surcharge_features,
    filter_valid_pickup_times,
    with_calendar_features,
)
from kerbside.operators.quality import build_quality_report
from kerbside.operators.selection import select_first_rows
from kerbside.operators.split import split_holdout, exclude_seen_rows
from kerbside.operators.surcharge_model import CLASS_VALUES
from kerbside.operators.uploads import validate_lines, infer_column_types
from kerbside.sources.row_ids import with_row_ids
from kerbside.sources.scratch import new_scratch_path, resolve_output_path
from kerbside.sources.tables import read_table, write_table


def trip_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files with varying schemas into one typed trip table, quarantining invalid lines."""
    tables = UploadTables(spark, output or new_scratch_path(spark, "uploads"))
    tables.load(read_table(spark, data_dir, "trip_csv_lines"))
    return tables.trips()


def trip_csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the rejected CSV lines, each with its first validation failure."""
    rejected_df = validate_lines(read_table(spark, data_dir, "trip_csv_lines")).filter(
        col("outcome") == "rejected"
    )
    return write_table(
        rejected_df.select(*QUARANTINE_COLUMNS),
        resolve_output_path(spark, output, "quarantine"),
    )


def trip_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to detect schema drift before ingestion."""
    return infer_column_types(read_table(spark, data_dir, "trip_csv_lines"))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, suspect and duplicate trips per fleet."""
    return build_quality_report(read_table(spark, data_dir, "trip_records"))


def trip_row_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a stable ID to every row of the trip feed, including redelivered duplicates."""
    return with_row_ids(
        read_table(spark, data_dir, "trip_feed"),
        resolve_output_path(spark, output, "numbered-feed"),
    )


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, time of day, weekday, fractional hour and time slot for trips with a pickup time."""
    trips = with_calendar_features(
        filter_valid_pickup_times(read_table(spark, data_dir, "trip_records"))
    )
    return trips.select(
        "trip_id",
        "lon",
        "lat",
        "pickup_date",
        "pickup_time",
        "weekday",
        "time_in_hours",
        "time_slot",
    )


def surcharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp, features and one-vs-rest labels for training trips with a valid pickup time."""
    trips = with_calendar_features(
        build_surcharge_features(read_table(spark, data_dir, "surcharge_train"))
    )
    label_names = ("y_plus", "y_zero", "y_minus")
    labels = [
        one_vs_rest_label("surcharge", value).alias(name)
        for name, value in zip(label_names, CLASS_VALUES)
    ]
    return trips.select(
        "trip_id",
        "pickup_ts",
        "weekday",
        "time_in_hours",
        "lon",
        "lat",
        "surcharge",
        *labels,
    )


def first_trips(
    spark: SparkSession, data_dir: str, count: int = 1_120_000
) -> DataFrame:
    """Return the first `count` trips in load order (`trip_id`) as a fixed-size training set."""
    return select_first_rows(
        read_table(spark, data_dir, "trip_records"), "trip_id", count
    )


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training set and a holdout set with no duplicates of training rows, and return each trip's split."""
    output = output or new_scratch_path(spark, "holdout")
    train_df, test_df = (
        write_table(
            trips.dropna(subset="lpep_pickup_datetime"), f"{output}/{name}"
        ).withColumn("split", lit(name))
        for name, trips in split_holdout(read_table(spark, data_dir, "trip_records"))
        ._asdict()
        .items()
    )
    return train_df.union(test_df).select("trip_id", "split")


def surcharge_unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct test rows that are absent from the training set, ignoring `trip_id`."""
    test_df, train_df = (
        read_table(spark, data_dir, name).drop("trip_id")
        for name in ("surcharge_test", "surcharge_train")
    )
    return exclude_seen_rows(test_df, train_df)
