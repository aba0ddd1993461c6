"""Evaluate zone recommendations against actual pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, get, lit

from kerbside.functions.clock import (
    DAY_NUMBERS,
    SLOTS,
    day_number,
    next_slot_start,
    slot_start,
    time_slot,
)
from kerbside.functions.numeric import nested_literal, total
from kerbside.jobs.demand_store import DemandStore, ModelSource
from kerbside.operators.demand_answers import normalise_requests
from kerbside.operators.demand_model import UNKNOWN
from kerbside.operators.features import usable_pickups
from kerbside.sources.scratch import cached
from kerbside.sources.versioned import Draft
from kerbside.streaming.base import VersionedTableJob, upsert_counts

_COUNT_COLUMNS = ["n_all", "n_advised", "n_busiest"]


class OutcomeTracker(VersionedTableJob):
    """Tracks how each request's recommended zone performed in the requested two-hour window.

    All requests for a window get the same recommendation, so outcomes are stored once per window and
    requests reference their window. A late trip therefore rewrites one day's windows but no requests,
    and neither stream waits for the other or buffers rows in stream-stream join state.

    `model` and its zone map are saved on the first run; restarts use the saved copies.
    """

    KEY = "event_id"
    SCHEMAS = {
        "requests": "request_id bigint, zone_id bigint, window_start timestamp_ntz",
        "pickups": "window_start timestamp_ntz, zone_id bigint, n_trips bigint",
        "windows": "window_start timestamp_ntz, n_all bigint, n_advised bigint, n_busiest bigint",
    }
    GROWING = ("requests",)

    def __init__(self, spark: SparkSession, path: str, model: ModelSource):
        super().__init__(spark, path)
        saved_model = DemandStore(spark, f"{path}/model").load_or_create(
            model, may_be_empty=False
        )
        predictions = sorted(
            saved_model.predictions()
            .select("day_no", "time_slot", "predicted")
            .collect()
        )
        slot_index = (
            (day_number("window_start") - DAY_NUMBERS[0]) * len(SLOTS)
            + time_slot("window_start")
            - SLOTS[0]
        )
        self._advised = get(
            nested_literal([row.predicted for row in predictions], "array<bigint>"),
            slot_index,
        )
        self._zones = saved_model.zones

    def events(self, requests: DataFrame, trips: DataFrame) -> DataFrame:
        """Build the job's input stream: the union of valid requests and trips, each assigned to its window."""
        request_events = (
            normalise_requests(requests)
            .filter((col("time_slot") != UNKNOWN) & (col("day_no") != UNKNOWN))
            .withColumn(
                "window_start", next_slot_start("requested_at", "time_slot", "day_no")
            )
            .select(
                concat(lit("r"), "request_id"),
                "request_id",
                self._advised,
                "window_start",
            )
        )
        trip_events = self._zones.label(usable_pickups(trips)).select(
            concat(lit("t"), "trip_id"), lit(None), "zone_id", slot_start("pickup_ts")
        )
        return request_events.union(trip_events).toDF(
            self.KEY, "request_id", "zone_id", "window_start"
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        keys = ["window_start", "zone_id"]
        window_date = col("window_start").cast("date")
        is_trip = col("request_id").isNull()
        with cached(batch_df.drop(self.KEY)) as events:
            draft.extend("requests", events.filter(~is_trip))
            counts = (
                events.filter(is_trip).groupBy(*keys).agg(count("*").alias("n_trips"))
            )
            updated_counts = upsert_counts(draft, "pickups", counts, keys, window_date)
        windows = updated_counts.groupBy("window_start").agg(
            F.sum("n_trips").alias("n_all"),
            total("n_trips", col("zone_id") == self._advised).alias("n_advised"),
            F.max("n_trips").alias("n_busiest"),
        )
        draft.replace("windows", windows, window_date, gather=True)

    def outcomes(self) -> DataFrame:
        """Return each request with its window's pickup counts: total, recommended zone and busiest zone."""
        version = self.tables.latest()
        joined = version.read("requests").join(
            version.read("windows"), "window_start", "left"
        )
        return joined.fillna(0, _COUNT_COLUMNS).select(
            "request_id", "zone_id", "window_start", *_COUNT_COLUMNS
        )
