"""Streaming jobs that serve and incrementally update the demand model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import weekday_name
from kerbside.jobs.demand_store import (
    MODEL_TABLES,
    DemandStore,
    ModelSource,
    resolve_model,
    read_model,
    write_model,
)
from kerbside.operators.demand_answers import (
    normalise_requests,
    with_demand_predictions,
)
from kerbside.operators.demand_model import TIME_KEYS, TOP_ZONES, DemandModel
from kerbside.operators.features import usable_pickups
from kerbside.sources.scratch import checkpointed
from kerbside.sources.versioned import Draft
from kerbside.streaming.base import StreamJob, VersionedTableJob


class HotspotRanker(VersionedTableJob):
    """Updates a stored demand model with streaming trips and publishes the top zones per time slot and weekday.

    `first_model` seeds the counts on the first run only; restarts resume from the stored counts.
    """

    SCHEMAS = {
        **MODEL_TABLES,
        "ranking": "time_slot int, weekday string, zone_rank int, zone_id bigint, score double",
    }

    def __init__(self, spark: SparkSession, path: str, first_model: ModelSource):
        super().__init__(spark, path)
        if not self.tables.latest().partitions("counts"):
            with self.tables.update() as draft:
                _publish(draft, resolve_model(first_model))
        self.zones = read_model(self.tables.latest()).zones

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_pickups(stream).select("trip_id", "lat", "lon", *TIME_KEYS)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        _publish(
            draft,
            read_model(draft, self.zones).plus(DemandModel.fit(batch_df, self.zones)),
        )

    def ranking(self) -> DataFrame:
        """Return the latest committed ranking, which is never partially written."""
        return self.tables.latest().read("ranking")


def _publish(draft: Draft, model: DemandModel) -> None:
    write_model(draft, model)
    top_zones = (
        read_model(draft, model.zones).scores().filter(col("zone_rank") <= TOP_ZONES)
    )
    draft.replace(
        "ranking", top_zones.withColumn("weekday", weekday_name("day_no")).coalesce(1)
    )


class RequestAnswerer(StreamJob):
    """Appends one response per request, looked up from predictions precomputed for all possible inputs.

    `model` is saved on the first run; restarts use the saved model.
    """

    KEY = "request_id"
    _SCHEMA = "request_id bigint, zone_id bigint, score double, is_known boolean"

    def __init__(self, spark: SparkSession, path: str, model: ModelSource):
        super().__init__(spark, path)
        self.model = DemandStore(spark, f"{path}/model").load_or_create(model)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalise_requests(stream).select("request_id", *TIME_KEYS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Checkpoint the predictions to avoid rescoring all zones on every batch.
        responses = with_demand_predictions(
            stream, checkpointed(self.model.answers())
        ).select(
            "request_id",
            get("best_zones", 0).alias("zone_id"),
            col("best_score").alias("score"),
            coalesce("is_known", lit(False)).alias("is_known"),
        )
        return responses.writeStream.format("parquet").option(
            "path", f"{self.path}/answers"
        )

    def answers(self) -> DataFrame:
        """Return all responses so far. `zone_id` is null for requests missing a time slot or weekday."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.path}/answers")
