"""Streaming jobs that process all available data in a table and then stop.

Rerunning a job with the same `output` processes only files added since the previous run, using the
zone map or model from its first run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs.upload_tables import LINES_PER_BATCH
from kerbside.plans.inputs import recorded_demand, load_surcharge_model, stored_zones
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import stream_table
from kerbside.streaming.demand import HotspotRanker, RequestAnswerer
from kerbside.streaming.outcomes import OutcomeTracker
from kerbside.streaming.surcharge import IncrementalSurchargeTrainer, SurchargeScorer
from kerbside.streaming.uploads import UploadLoader
from kerbside.streaming.zones import ZoneDemandCounter, ZoneLabeller, ZoneTracker


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lines_per_batch: int = LINES_PER_BATCH,
) -> DataFrame:
    """Ingest trip files as they are uploaded and return the ledger of per-file results."""
    job = UploadLoader(
        spark, output or new_scratch_path(spark, "live-uploads"), lines_per_batch
    )
    # An upload can span several Parquet files, so the loader batches the backlog by upload rather than by file.
    job.catch_up(stream_table(spark, data_dir, "trip_csv_lines", files_per_batch=None))
    return job.tables.ledger()


def stream_zone_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append deduplicated valid live trips with their zone, time slot and weekday, and quarantine invalid trips."""
    job = ZoneLabeller(
        spark,
        output or new_scratch_path(spark, "live-labels"),
        stored_zones(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.labelled()


def stream_zone_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and late pickups per zone and two-hour window. Late pickups arrive after the window ends."""
    job = ZoneDemandCounter(
        spark,
        output or new_scratch_path(spark, "live-demand"),
        stored_zones(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.counts()


def stream_zone_tracking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update zone centroids from the trips received each day and return daily snapshots of the zone map."""
    job = ZoneTracker(
        spark,
        output or new_scratch_path(spark, "live-zones"),
        stored_zones(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.daily_maps()


def stream_demand_hotspots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add live trips to the historical counts and return the top three zones per time slot and weekday."""
    train = partial(recorded_demand, spark, data_dir)
    job = HotspotRanker(
        spark, output or new_scratch_path(spark, "live-hotspots"), train
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.ranking()


def stream_request_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request once, flagging time slots and weekdays not seen in training."""
    train = partial(recorded_demand, spark, data_dir)
    job = RequestAnswerer(
        spark, output or new_scratch_path(spark, "live-answers"), train
    )
    job.catch_up(stream_table(spark, data_dir, "demand_requests"))
    return job.answers()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count live pickups in each request's target window: overall, in the recommended zone and in the busiest zone."""
    train = partial(recorded_demand, spark, data_dir)
    job = OutcomeTracker(
        spark, output or new_scratch_path(spark, "live-outcomes"), train
    )
    job.catch_up(
        job.events(
            *(
                stream_table(spark, data_dir, name)
                for name in ("demand_requests", "trip_feed")
            )
        )
    )
    return job.outcomes()


def stream_surcharge_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict surcharges for live trips and return the stored model's daily accuracy."""
    job = SurchargeScorer(
        spark,
        output or new_scratch_path(spark, "live-scores"),
        load_surcharge_model(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.daily_accuracy()


def stream_surcharge_learning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally train the stored model on live trips and return its weights and loss after each batch."""
    job = IncrementalSurchargeTrainer(
        spark,
        output or new_scratch_path(spark, "live-model"),
        load_surcharge_model(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "trip_feed"))
    return job.updates()
