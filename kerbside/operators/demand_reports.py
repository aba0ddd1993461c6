"""Demand reports by zone and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
)

from kerbside.functions.clock import (
    DAY_NUMBERS,
    MINUTES_PER_DAY,
    minute_of_day,
    weekday_name,
)
from kerbside.functions.numeric import ratio, total
from kerbside.operators.demand_model import (
    ALPHA,
    TIME_KEYS,
    TOP_ZONES,
    DemandModel,
    aggregate_demand,
    demand_score,
)
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.scratch import checkpointed

MINUTE_ALPHA = 2.0


def busiest_zones_by_date(
    pickups: DataFrame, zones: ZoneMap, top_n: int = TOP_ZONES
) -> DataFrame:
    """Return the `top_n` zones by pickup count for each date and slot, with their share of the slot's pickups."""
    slot_window = Window.partitionBy("pickup_date", "time_slot")
    ranked = _aggregate_daily_demand(pickups, zones).select(
        "pickup_date",
        "time_slot",
        row_number()
        .over(slot_window.orderBy(desc("n_trips"), "zone_id"))
        .alias("zone_rank"),
        "zone_id",
        "n_trips",
        ratio("n_trips", F.sum("n_trips").over(slot_window)).alias("share"),
    )
    return ranked.filter(col("zone_rank") <= top_n)


def compare_expected_and_observed(
    pickups: DataFrame, zones: ZoneMap, alpha: float = ALPHA
) -> DataFrame:
    """Compare observed pickups per zone, date and slot with the zone's predicted share of the slot total."""
    cells = checkpointed(_aggregate_daily_demand(pickups, zones))
    probabilities = (
        DemandModel.from_cells(cells, zones)
        .scores([alpha])
        .select(*TIME_KEYS, "zone_id", "probability")
    )
    expected = F.sum("n_trips").over(
        Window.partitionBy("pickup_date", "time_slot")
    ) * col("probability")
    return (
        cells.join(broadcast(probabilities), [*TIME_KEYS, "zone_id"])
        .select(
            "pickup_date",
            "time_slot",
            "zone_id",
            col("n_trips").alias("n_observed"),
            expected.alias("expected"),
        )
        .withColumn("ratio", ratio("n_observed", "expected"))
    )


def compute_zone_drift(
    history: DataFrame, live: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Compare each zone's share of live pickups with its share of historical pickups."""
    combined = history.selectExpr("lat", "lon", "false AS is_live").union(
        live.selectExpr("lat", "lon", "true")
    )
    count_aggs = [
        count_if(~col("is_live")).alias("n_history"),
        count_if("is_live").alias("n_live"),
    ]
    observed_counts = zones.label(combined).groupBy("zone_id").agg(*count_aggs)
    zone_counts = checkpointed(
        zones.with_empty_zones(observed_counts, "n_history", "n_live")
    )
    n_history, n_live = zone_counts.agg(F.sum("n_history"), F.sum("n_live")).first()
    shares = {
        "history_share": ratio("n_history", lit(n_history)),
        "live_share": ratio("n_live", lit(n_live)),
    }
    return zone_counts.withColumns(shares).withColumn(
        "share_ratio", ratio("live_share", "history_share")
    )


def busiest_zone_by_minute(
    pickups: DataFrame, zones: ZoneMap, alpha: float = MINUTE_ALPHA
) -> DataFrame:
    """Return the top-scoring zone for each minute of the week, using minute of day instead of slot as the feature."""
    day_aggs = [
        count_if(col("day_no") == day).alias(f"day_{day}") for day in DAY_NUMBERS
    ]
    by_minute = zones.label(pickups).groupBy(
        "zone_id", minute_of_day("pickup_ts").alias("minute_of_day")
    )
    cells = checkpointed(by_minute.agg(F.count("*").alias("n_at_minute"), *day_aggs))

    trip_count = total("n_at_minute").alias("n_trips")
    day_counts = array(*(total(f"day_{day}") for day in DAY_NUMBERS)).alias("by_day")
    n_total, day_totals, n_minutes = cells.agg(
        trip_count, day_counts, count_distinct("minute_of_day")
    ).first()
    global_counts = {
        "n_total": n_total,
        "n_minutes": n_minutes,
        "n_days": sum(count > 0 for count in day_totals),
    }
    scores = (
        cells.groupBy("zone_id")
        .agg(trip_count, day_counts)
        .withColumn(
            "minute_of_day", explode(sequence(lit(0), lit(MINUTES_PER_DAY - 1)))
        )
        .join(cells, ["zone_id", "minute_of_day"], "left")
        .fillna(0, ["n_at_minute"])
        .select("*", posexplode("by_day").alias("day_index", "n_on_day"))
        .withColumns({name: lit(value) for name, value in global_counts.items()})
        .withColumn("score", demand_score("n_at_minute", "n_minutes", alpha))
    )
    rank = row_number().over(
        Window.partitionBy("minute_of_day", "day_index").orderBy(
            desc("score"), "zone_id"
        )
    )
    top_ranked = scores.withColumn("zone_rank", rank).filter(col("zone_rank") == 1)
    weekday = weekday_name(col("day_index") + 1).alias("weekday")
    return top_ranked.select(
        weekday, "minute_of_day", "zone_id", "score", log("score").alias("log_score")
    )


def _aggregate_daily_demand(pickups: DataFrame, zones: ZoneMap) -> DataFrame:
    return aggregate_demand(
        pickups, zones, col("pickup_ts").cast("date").alias("pickup_date")
    )
