"""Predict the highest-demand zones for cab requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
)

from kerbside.functions.clock import SLOTS, named_day_number
from kerbside.kernels.bayes import replay_events
from kerbside.operators.demand_model import ALPHA, TIME_KEYS, UNKNOWN, DemandModel
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.scratch import checkpointed

MAX_DISTANCE_DEGREES = 0.05
EVENTS_PER_SEGMENT = 100_000


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Normalise requests to use `day_no`, `lat` and `lon`. Slots and weekdays with no exact match become unknown."""
    slot = col("time_slot")
    normalised_slot = when(slot.between(SLOTS[0], SLOTS[-1]), slot).when(
        slot.isNotNull(), UNKNOWN
    )
    encoded = requests.withColumns(
        {"time_slot": normalised_slot, "day_no": named_day_number("weekday")}
    )
    return encoded.drop("weekday").withColumnsRenamed(
        {"cab_latitude": "lat", "cab_longitude": "lon"}
    )


def with_demand_predictions(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join the output of `DemandModel.answers` to requests. Added columns are null if the slot or day is null."""
    return requests.join(broadcast(predictions), TIME_KEYS, "left")


def find_best_zone_within_radius(
    requests: DataFrame,
    model: DemandModel,
    reach: float = MAX_DISTANCE_DEGREES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return the top-scoring zone centred within `reach` of the cab, for each request with a slot and day."""
    valid_requests = requests.dropna(subset=TIME_KEYS)
    candidates = with_demand_predictions(
        model.zones.with_zones_in_reach(valid_requests, reach), model.answers(alpha)
    )

    def build_sort_key(zone: Column) -> Column:
        score = get("all_scores", zone["position"]).alias("score")
        return struct(score, (-zone["position"]).alias("tie_break"), zone.alias("zone"))

    best_zones = candidates.withColumn(
        "best", array_max(transform("in_reach", build_sort_key))
    )
    n_candidates = F.size("in_reach").cast("bigint").alias("n_in_reach")
    zone_id = model.zones.id_at("best.zone.position").alias("zone_id")
    return best_zones.select(
        "request_id", n_candidates, zone_id, "best.score", "best.zone.distance"
    )


def predict_as_of(
    requests: DataFrame,
    history: DataFrame,
    new_trips: DataFrame,
    zones: ZoneMap,
    alpha: float = ALPHA,
    events_per_stretch: int = EVENTS_PER_SEGMENT,
) -> DataFrame:
    """Make a point-in-time prediction per request from `history` and the `new_trips` received by `requested_at`.

    Trips and requests are merged into one timeline and split into segments of bounded size, even
    between events with the same timestamp. A cumulative sum of per-segment counts gives each
    segment its initial model. Segments are then replayed in parallel, so the cost is linear and
    requests are never joined to trips.
    """
    trip_events = zones.label(new_trips).selectExpr(
        "received_at AS moment",
        "false AS is_request",
        "trip_id AS id",
        *TIME_KEYS,
        "zone_id",
    )
    request_events = requests.selectExpr(
        "requested_at AS moment", "true AS is_request", "request_id AS id", *TIME_KEYS
    )
    timeline = _segment_timeline(
        trip_events.unionByName(request_events, allowMissingColumns=True),
        events_per_stretch,
    )
    initial_profiles = _build_initial_profiles(timeline, zones.label(history), zones)
    return (
        timeline.groupBy("stretch")
        .cogroup(initial_profiles.groupBy("stretch"))
        .applyInArrow(
            lambda events, profiles: replay_events(events, profiles, alpha),
            "request_id bigint, n_known bigint, zone_id bigint, score double",
        )
    )


def _segment_timeline(events: DataFrame, size: int) -> DataFrame:
    """Add a segment id (`stretch`) that increases in event order, with at most `size` events per segment."""
    sort_cols = ["moment", "is_request", "id"]
    sorted_events = events.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # Range boundaries are sampled, so checkpoint to keep segment ids stable when the result is reused.
    return checkpointed(
        sorted_events.withColumn(
            "stretch", expr(f"monotonically_increasing_id() DIV {size:d}")
        )
    )


def _build_initial_profiles(
    timeline: DataFrame, zoned_history: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Build each segment's initial zone profiles from the history and all earlier segments."""
    columns = ["stretch", "zone_id", *TIME_KEYS, lit(1).alias("n_trips")]
    new_trips = timeline.filter(~col("is_request")).select(*columns)
    trips = (
        zoned_history.withColumn("stretch", lit(-1)).select(*columns).union(new_trips)
    )
    segment_models = DemandModel.from_cells(
        trips, zones, timeline.select("stretch").distinct()
    )
    return segment_models.of_earlier_periods().profiles.filter(col("stretch") >= 0)
