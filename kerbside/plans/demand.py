"""Training, prediction and evaluation queries for the demand model over the stored zones."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, get, lit

from kerbside.functions.clock import weekday_name
from kerbside.functions.numeric import total
from kerbside.jobs.corrected_model import CorrectedDemandModel
from kerbside.jobs.demand_store import DemandStore
from kerbside.operators import demand_answers, demand_metrics, demand_reports
from kerbside.operators.demand_model import TIME_KEYS, aggregate_demand
from kerbside.operators.features import usable_pickups
from kerbside.plans.inputs import (
    live_pickups,
    logged_questions,
    recorded_demand,
    recorded_pickups,
    stored_zones,
)
from kerbside.sources.scratch import new_scratch_path, resolve_output_path
from kerbside.sources.tables import read_table, write_table


def demand_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid trips and their distinct time slots and weekdays, which normalise the demand scores."""
    slot_counts = recorded_pickups(spark, data_dir).groupBy(*TIME_KEYS).count()
    return slot_counts.agg(
        total("count").alias("n_trips"),
        count_distinct("time_slot").alias("n_slots"),
        count_distinct("day_no").alias("n_weekdays"),
    )


def demand_model_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save trip counts by zone, time slot and weekday with their zone map, and return the counts."""
    store = DemandStore(spark, output or new_scratch_path(spark, "demand-model"))
    store.create(recorded_demand(spark, data_dir))
    return store.load().counts()


def demand_model_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the trip feed into the saved model in batches and return the counts before and after.

    Rerunning with the same `output` adds only trips that have not been merged yet.
    """
    store = DemandStore(spark, output or new_scratch_path(spark, "demand-model"))
    if not store.exists():
        store.create(recorded_demand(spark, data_dir))
    for batch in _split_by_time_range(
        read_table(spark, data_dir, "trip_feed"), "received_at", batches
    ):
        store.merge(usable_pickups(batch))

    before = store.load_first().counts().withColumnRenamed("n_trips", "n_before")
    after = store.load().counts().filter(col("feature") != "all")
    joined = after.join(before, ["zone_id", "feature", "value"], "left").fillna(
        0, ["n_before"]
    )
    return joined.selectExpr(
        "zone_id",
        "feature",
        "value",
        "n_before",
        "n_trips - n_before AS n_added",
        "n_trips",
    )


def demand_model_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply corrections to the saved model in batches and return the counts before and after.

    Rerunning with the same `output` is idempotent.
    """
    model = CorrectedDemandModel(
        spark, output or new_scratch_path(spark, "corrected-model")
    )
    if not model.exists():
        model.create(
            read_table(spark, data_dir, "trip_records"), stored_zones(spark, data_dir)
        )
    for batch in _split_by_time_range(
        read_table(spark, data_dir, "trip_corrections"), "issued_at", batches
    ):
        model.merge(batch)
    return model.counts()


def demand_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's prior and its smoothed time slot and weekday likelihoods."""
    return recorded_demand(spark, data_dir).likelihoods()


def demand_score_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the score for every zone, time slot and weekday as a lookup table for demand maps."""
    weekday = weekday_name("day_no").alias("weekday")
    grid = (
        recorded_demand(spark, data_dir)
        .scores()
        .select("time_slot", weekday, "zone_id", "score", "probability")
    )
    return write_table(grid, resolve_output_path(spark, output, "score-grid"))


def demand_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring zones and the top three zones for each logged request."""
    predictions = recorded_demand(spark, data_dir).answers()
    scored_requests = demand_answers.with_demand_predictions(
        logged_questions(spark, data_dir), predictions
    )
    return scored_requests.select("request_id", "best_zones", "top_three", "best_score")


def demand_answers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time prediction for each request, using only trips known at request time."""
    return demand_answers.predict_as_of(
        logged_questions(spark, data_dir),
        recorded_pickups(spark, data_dir),
        live_pickups(spark, data_dir),
        stored_zones(spark, data_dir),
    )


def demand_nearby_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the highest-demand zone within the search radius of the requesting cab."""
    return demand_answers.find_best_zone_within_radius(
        logged_questions(spark, data_dir), recorded_demand(spark, data_dir)
    )


def demand_minute_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the busiest zone for every minute of the week."""
    return demand_reports.busiest_zone_by_minute(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def observed_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three zones by observed pickup count for each date and time slot."""
    return demand_reports.busiest_zones_by_date(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def demand_expected_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected pickups by zone, date and time slot to detect surges."""
    return demand_reports.compare_expected_and_observed(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's share of live and historical trips to detect drift that calls for retraining."""
    history = recorded_pickups(spark, data_dir)
    live = live_pickups(spark, data_dir)
    return demand_reports.compute_zone_drift(
        history, live, stored_zones(spark, data_dir)
    )


def demand_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted zones for each live trip. On a tie, only the first zone counts as a hit."""
    model = recorded_demand(spark, data_dir)
    predictions = demand_answers.with_demand_predictions(
        model.zones.label(live_pickups(spark, data_dir)), model.answers()
    )
    hit = (col("zone_id") == get("best_zones", 0)).cast("int").alias("hit")
    weekday = weekday_name("day_no").alias("weekday")
    return predictions.select(
        "trip_id", "time_slot", weekday, "zone_id", "best_zones", hit
    )


def demand_top_three_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 and top-3 accuracy on live trips by time slot and weekday."""
    model = recorded_demand(spark, data_dir)
    return demand_metrics.top_three_accuracy(
        model, aggregate_demand(live_pickups(spark, data_dir), model.zones)
    )


def demand_zone_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone precision and recall on live trips to find zones recommended too often or never."""
    model = recorded_demand(spark, data_dir)
    return demand_metrics.zone_precision_recall(
        model, aggregate_demand(live_pickups(spark, data_dir), model.zones)
    )


def demand_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with baselines that predict the busiest zone overall or per time slot and weekday."""
    zones = stored_zones(spark, data_dir)
    train, test = (
        aggregate_demand(loader(spark, data_dir), zones)
        for loader in (recorded_pickups, live_pickups)
    )
    return demand_metrics.compare_with_baselines(train, test, zones)


def demand_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the smoothing parameter with leave-one-week-out cross-validation."""
    return demand_metrics.cross_validate(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def demand_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model with nightly retraining and return its daily accuracy."""
    return demand_metrics.rolling_backtest(
        recorded_pickups(spark, data_dir), stored_zones(spark, data_dir)
    )


def _split_by_time_range(
    df: DataFrame, time_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into `n_batches` batches covering equal-width ranges of `time_col`."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is not None:
        period = max_ts + timedelta.resolution - min_ts
        bounds = (
            lit((min_ts + period * i // n_batches).isoformat()).cast("timestamp_ntz")
            for i in range(n_batches + 1)
        )
        for start, end in pairwise(bounds):
            yield df.filter((col(time_col) >= start) & (col(time_col) < end))
