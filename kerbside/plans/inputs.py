"""Loaders that prepare query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.demand_answers import normalise_requests
from kerbside.operators.demand_model import DemandModel
from kerbside.operators.features import (
    PICKUP_COLUMNS,
    build_labelled_examples,
    usable_pickups,
)
from kerbside.operators.surcharge_model import SurchargeModel
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.tables import read_table


def stored_zones(spark: SparkSession, data_dir: str) -> ZoneMap:
    return ZoneMap.from_table(read_table(spark, data_dir, "zone_centroids"))


def load_surcharge_model(spark: SparkSession, data_dir: str) -> SurchargeModel:
    return SurchargeModel.from_table(read_table(spark, data_dir, "surcharge_weights"))


def recorded_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trips from `trip_records`. Duplicate trips with different IDs are kept."""
    return usable_pickups(read_table(spark, data_dir, "trip_records"))


def zoned_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical pickups and label them with the stored zones."""
    return stored_zones(spark, data_dir).label(recorded_pickups(spark, data_dir))


def recorded_demand(spark: SparkSession, data_dir: str) -> DemandModel:
    """Fit the demand model on historical trips using the stored zones."""
    return DemandModel.fit(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def live_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the valid trips from `trip_feed`. Redeliveries are exact duplicates."""
    feed = read_table(spark, data_dir, "trip_feed").select(
        "trip_id", "received_at", *PICKUP_COLUMNS
    )
    return usable_pickups(feed.distinct())


def logged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `demand_requests` and deduplicate by request ID. Retries are exact duplicates."""
    return normalise_requests(
        read_table(spark, data_dir, "demand_requests")
    ).dropDuplicates(["request_id"])


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_examples(read_table(spark, data_dir, "surcharge_train"))


def held_out_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_examples(read_table(spark, data_dir, "surcharge_test"))
