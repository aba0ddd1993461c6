"""Jobs that rank the busiest zones from raw trips and evaluate the demand model's accuracy."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from kerbside.errors import InputError
from kerbside.functions.clock import SLOTS, WEEKDAYS
from kerbside.operators.demand_metrics import accuracy_by_alpha
from kerbside.operators.demand_model import (
    ALPHA,
    ALPHAS,
    TOP_ZONES,
    DemandModel,
    aggregate_demand,
)
from kerbside.operators.features import PICKUP_COLUMNS, usable_pickups
from kerbside.operators.kmeans import DEFAULT_ITERATIONS, DEFAULT_NUM_ZONES, fit_zones
from kerbside.operators.split import split_holdout
from kerbside.sources.row_ids import with_ids_in_file_order
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import create_local_df, write_table
from kerbside.sources.trip_files import is_parquet, read_trips

log = logging.getLogger(__name__)

HOTSPOT_SCHEMA = "zone_rank int, zone_id bigint, lat double, lon double, n_trips bigint, score double, is_best boolean"


def find_hotspots(
    spark: SparkSession,
    input_path: str,
    time_slot: int,
    weekday: str,
    multi_line: bool = False,
    **kwargs,
) -> DataFrame:
    """Run `rank_hotspots` on the trip files at `input_path`, forwarding `kwargs`."""
    trips = load_trips(spark, input_path, multi_line, only=("trip_id", *PICKUP_COLUMNS))
    return rank_hotspots(trips, time_slot, weekday, **kwargs)


def evaluate_demand(
    spark: SparkSession, input_path: str, multi_line: bool = False, **kwargs
) -> DataFrame:
    """Run `holdout_accuracy` on the trip files at `input_path`, forwarding `kwargs`."""
    return holdout_accuracy(load_trips(spark, input_path, multi_line), **kwargs)


def rank_hotspots(
    trips: DataFrame,
    time_slot: int,
    weekday: str,
    k: int = DEFAULT_NUM_ZONES,
    iterations: int = DEFAULT_ITERATIONS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit zones and return the top three for a slot and weekday, plus any others tied for first place."""
    if time_slot not in SLOTS or weekday not in WEEKDAYS:
        raise ValueError(
            f"ask for a slot from 1 to 12 and a day like 'Friday', not {time_slot!r} and {weekday!r}"
        )
    spark = trips.sparkSession
    pickups = usable_pickups(trips)
    zones = fit_zones(pickups, k, iterations).zones
    is_requested_time = (col("time_slot") == time_slot) & (
        col("day_no") == WEEKDAYS.index(weekday) + 1
    )
    scores = DemandModel.fit(pickups, zones).scores([alpha]).filter(is_requested_time)
    top_zones = scores.filter((col("zone_rank") <= TOP_ZONES) | col("is_best"))
    ranked = sorted(
        top_zones.select(
            "zone_rank", "zone_id", "n_trips", "score", "is_best"
        ).collect()
    )

    log.info(
        "Busiest zones for slot %d on %s: %s",
        time_slot,
        weekday,
        [row.zone_id for row in ranked if row.is_best],
    )
    log.info("Top three zones: %s", [row.zone_id for row in ranked[:TOP_ZONES]])
    centroids = dict(zip(zones.ids.tolist(), zones.centres.tolist()))
    return create_local_df(
        spark,
        ((*row[:2], *centroids[row.zone_id], *row[2:]) for row in ranked),
        HOTSPOT_SCHEMA,
    )


def holdout_accuracy(
    trips: DataFrame,
    train_rows: int | None = None,
    test_rows: int | None = None,
    k: int = DEFAULT_NUM_ZONES,
    iterations: int = DEFAULT_ITERATIONS,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Compute holdout accuracy for each smoothing value. Test trips are not used to fit zones or counts.

    The first 80% of the rows form the training set, unless fixed sizes are given.
    """
    train, test = map(
        usable_pickups, split_holdout(trips, train_rows=train_rows, test_rows=test_rows)
    )
    zones = fit_zones(train, k, iterations).zones
    return accuracy_by_alpha(
        DemandModel.fit(train, zones), aggregate_demand(test, zones), alphas
    )


def load_trips(
    spark: SparkSession,
    input_path: str,
    multi_line: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Load trip files for repeated scans, optionally selecting just the columns in `only`.

    CSV input is parsed once into a typed table. Files without a `trip_id` are assigned ids in file order.
    """
    trips = read_trips(
        spark, input_path, TABLE_SCHEMAS["trip_records"], PICKUP_COLUMNS, multi_line
    )
    if only is not None:
        trips = trips.select(*(name for name in trips.columns if name in only))
    if "trip_id" not in trips.columns:
        return with_ids_in_file_order(
            trips, input_path, new_scratch_path(spark, "typed-trips"), "trip_id"
        )
    is_missing_id = col("trip_id").isNull() & col("lpep_pickup_datetime").isNotNull()
    if is_parquet(input_path):
        n_missing_ids = trips.filter(is_missing_id).count()
    else:
        obs = Observation()
        trips = write_table(
            trips.observe(obs, count_if(is_missing_id).alias("n")),
            new_scratch_path(spark, "typed-trips"),
        )
        n_missing_ids = obs.get["n"]
    if n_missing_ids:
        raise InputError(
            f"{input_path} has trips without a whole number as trip_id, so their order is unknown"
        )
    return trips
