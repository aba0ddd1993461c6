"""Feature engineering for the demand and surcharge models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.functions import clock
from kerbside.functions.geometry import has_finite_coordinates
from kerbside.functions.numeric import with_pushdown_barrier, finite_or_null, is_finite

# Maps source column names to the short names used throughout the library.
COLUMN_RENAMES = {
    "lpep_pickup_datetime": "pickup_ts",
    "pickup_longitude": "lon",
    "pickup_latitude": "lat",
    "improvement_surcharge": "surcharge",
}
PICKUP_COLUMNS = ("lpep_pickup_datetime", "pickup_longitude", "pickup_latitude")
SURCHARGE_COLUMNS = tuple(COLUMN_RENAMES)


def rename_trip_columns(
    trips: DataFrame, column_mapping: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Rename trip columns to the library's names. Pass `column_mapping` to support other source schemas."""
    return trips.withColumnsRenamed(dict(column_mapping))


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null pickup time. String values must parse as month-first timestamps."""
    trips = rename_trip_columns(trips)
    if dict(trips.dtypes)["pickup_ts"] == "string":
        trips = trips.withColumn(
            "pickup_ts", with_pushdown_barrier(clock.parse_month_first("pickup_ts"))
        )
    return trips.filter(col("pickup_ts").isNotNull())


def with_slot_and_day(trips: DataFrame) -> DataFrame:
    """Add the demand model's categorical features, `time_slot` and `day_no`."""
    return trips.withColumns(
        {
            "time_slot": clock.time_slot("pickup_ts"),
            "day_no": clock.day_number("pickup_ts"),
        }
    )


def usable_pickups(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid pickup time and finite coordinates, and add `time_slot` and `day_no`."""
    return with_slot_and_day(
        filter_valid_pickup_times(trips).filter(has_finite_coordinates())
    )


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the pickup date, time of day, weekday name, time in hours and time slot."""
    return trips.withColumns(
        {
            "pickup_date": col("pickup_ts").cast("date"),
            "pickup_time": clock.format_time_of_day("pickup_ts"),
            "weekday": clock.weekday_name(clock.day_number("pickup_ts")),
            "time_in_hours": clock.time_in_hours("pickup_ts"),
            "time_slot": clock.time_slot("pickup_ts"),
        }
    )


def build_surcharge_features(trips: DataFrame) -> DataFrame:
    """Keep trips with a pickup time, add `time_in_hours`, and set non-finite `lon`, `lat` and `surcharge` to null."""
    cleaned = {name: finite_or_null(name) for name in ("lon", "lat", "surcharge")}
    return filter_valid_pickup_times(trips).withColumns(
        {**cleaned, "time_in_hours": clock.time_in_hours("pickup_ts")}
    )


def build_labelled_examples(trips: DataFrame) -> DataFrame:
    """Return trips with complete features and labels for training or evaluating a surcharge model."""
    complete_df = filter_valid_pickup_times(trips).filter(
        has_finite_coordinates() & is_finite("surcharge")
    )
    return complete_df.withColumn("time_in_hours", clock.time_in_hours("pickup_ts"))
