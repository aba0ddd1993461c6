"""Streaming jobs that label and count trips by zone and update the zone centroids."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from kerbside.errors import InputError
from kerbside.functions.clock import slot_end, slot_start
from kerbside.functions.geometry import has_finite_coordinates
from kerbside.operators.features import (
    usable_pickups,
    with_calendar_features,
    rename_trip_columns,
)
from kerbside.operators.kmeans import ClusterAssignment, PointSet
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.tables import create_local_df
from kerbside.sources.versioned import Draft, Version
from kerbside.streaming.base import StreamJob, VersionedTableJob, upsert_counts

REPROCESS_WINDOW_DAYS = 31


class ZoneLabeller(StreamJob):
    """Appends each trip once, either labelled or quarantined for a missing pickup time or invalid coordinates.

    Both outputs are partitions of one file sink, whose commit log guarantees exactly-once writes.
    """

    _SCHEMA = (
        "trip_id bigint, received_at timestamp_ntz, pickup_ts timestamp_ntz, lon double, lat double,"
        " zone_id bigint, time_slot int, weekday string, outcome string"
    )

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap):
        super().__init__(spark, path)
        self.zones = self.pinned(zones)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trips = with_calendar_features(
            self.zones.label(rename_trip_columns(stream), keep_unplaced=True)
        )
        outcome = when(col("pickup_ts").isNull(), "no_time").when(
            ~has_finite_coordinates(), "no_position"
        )
        selected_df = trips.select(
            "trip_id",
            "received_at",
            "pickup_ts",
            "lon",
            "lat",
            "zone_id",
            "time_slot",
            "weekday",
        )
        output_df = selected_df.withColumn("outcome", outcome.otherwise("labelled"))
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.path}/trips")
        )

    def labelled(self) -> DataFrame:
        """Return the valid trips so far, with their zone, time slot and weekday."""
        trips = self._written().filter(col("outcome") == "labelled")
        return trips.select("trip_id", "pickup_ts", "zone_id", "time_slot", "weekday")

    def quarantine(self) -> DataFrame:
        """Return the quarantined trips with their `reason`: 'no_time' or 'no_position'."""
        trips = self._written().filter(col("outcome") != "labelled")
        return trips.select(
            "trip_id",
            "received_at",
            "pickup_ts",
            "lon",
            "lat",
            col("outcome").alias("reason"),
        )

    def _written(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.path}/trips")


class ZoneDemandCounter(VersionedTableJob):
    """Counts pickups per zone and two-hour window, updating past windows when trips arrive late."""

    SCHEMAS = {
        "demand": "window_start timestamp_ntz, zone_id bigint, n_trips bigint, n_late bigint"
    }

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap):
        super().__init__(spark, path)
        self.zones = self.pinned(zones)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = slot_start("pickup_ts").alias("window_start")
        is_late = (col("received_at") >= slot_end("pickup_ts")).alias("is_late")
        return self.zones.label(usable_pickups(stream)).select(
            "trip_id", "zone_id", window_start, is_late
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        keys = ["window_start", "zone_id"]
        counts = batch_df.groupBy(*keys).agg(
            count("*").alias("n_trips"), count_if("is_late").alias("n_late")
        )
        upsert_counts(draft, "demand", counts, keys, col("window_start").cast("date"))

    def counts(self) -> DataFrame:
        """Return the current counts. `n_late` counts trips received after their window ended."""
        return self.tables.latest().read("demand")


class ZoneTracker(VersionedTableJob):
    """Updates each zone centroid once per received date to the mean position of its trips on that day.

    A day's initial centroids are fixed, so per-zone sums accumulate across batches without rereading
    earlier ones. Points are still retained for the last `redo_days` received dates: an out-of-order
    trip for one of those days updates that day's map, and all later days are recomputed.
    Any older trip fails the job, because the maps can no longer be corrected.
    """

    SCHEMAS = {
        "points": "received_date date, lat double, lon double",
        "maps": "received_date date, zone_id bigint, n_trips bigint, lat double, lon double, sums array<double>",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: ZoneMap,
        redo_days: int = REPROCESS_WINDOW_DAYS,
    ):
        super().__init__(spark, path)
        self.first_zones = self.pinned(zones)
        self.redo_days = redo_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_date = col("received_at").cast("date").alias("received_date")
        return usable_pickups(stream).select("trip_id", received_date, "lat", "lon")

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        appended = draft.append("points", batch_df, col("received_date"))
        if not appended.partitions("points"):
            return
        first_day = appended.partitions("points")[0]
        later_days = {day for day in draft.partitions("maps") if day > first_day}
        if not later_days <= set(draft.partitions("points")):
            raise InputError(
                f"trips received on {first_day} come over {self.redo_days} days out of order"
            )
        assignment = _assign_daily_points(
            appended, first_day, self._zones_before(draft, first_day)
        )
        if first_day in draft.partitions("maps"):
            existing_sums = [
                row.sums for row in sorted(draft.read("maps", [first_day]).collect())
            ]
            assignment = ClusterAssignment(
                assignment.zones, assignment.sums + np.array(existing_sums)
            )

        rows = _build_zone_map_rows(first_day, assignment)
        for day in draft.partitions("points"):
            if day > first_day:
                assignment = _assign_daily_points(draft, day, assignment.moved())
                rows += _build_zone_map_rows(day, assignment)
        draft.replace(
            "maps",
            create_local_df(self.spark, rows, self.SCHEMAS["maps"]),
            col("received_date"),
        )
        draft.drop("points", draft.partitions("points")[::-1][self.redo_days :])

    def daily_maps(self) -> DataFrame:
        """Return each day's updated zone map. The latest map is provisional until a later day begins."""
        return self.tables.latest().read("maps").drop("sums")

    def zone_map(self, day: date) -> ZoneMap:
        """Return the zone map after the given day's centroid update, for labelling trips."""
        return ZoneMap.from_table(self.tables.latest().read("maps", [day]))

    def _zones_before(self, version: Version, day: str) -> ZoneMap:
        earlier_days = [
            map_day for map_day in version.partitions("maps") if map_day < day
        ]
        return (
            ZoneMap.from_table(version.read("maps", earlier_days[-1:]))
            if earlier_days
            else self.first_zones
        )


def _build_zone_map_rows(day: str, assignment: ClusterAssignment) -> list[tuple]:
    zone_stats = zip(
        assignment.zones.ids,
        assignment.n_trips,
        *assignment.moved().centres.T,
        assignment.sums,
    )
    return [(date.fromisoformat(day), *stats) for stats in zone_stats]


def _assign_daily_points(
    version: Version, day: str, zones: ZoneMap
) -> ClusterAssignment:
    return PointSet(version.read("points", [day]).withColumn("n_trips", lit(1))).assign(
        [zones]
    )[0]
