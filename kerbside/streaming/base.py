"""Shared streaming job logic: query startup, deduplication and idempotent batch processing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.operators.surcharge_model import SurchargeModel
from kerbside.operators.zone_map import ZoneMap
from kerbside.session import NARROW_ROW_ARROW_CONF, default_settings
from kerbside.sources.files import Folder
from kerbside.sources.scratch import checkpointed
from kerbside.sources.versioned import Draft, VersionedTables
from kerbside.streaming.redeliveries import STATE_STORE_CONF, deduplicate_stream

log = logging.getLogger(__name__)

Model = TypeVar("Model", ZoneMap, SurchargeModel)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under `path`.

    Rows are transformed by `prepare`, deduplicated on `KEY` and then passed to `writer`.
    """

    KEY: str | None = "trip_id"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def pinned(self, model: Model) -> Model:
        """Return the zone map or surcharge model saved on the first run, so all output uses the same model."""
        folder = Folder(self.spark, self.path)
        if not folder.exists("model.json"):
            folder.create_json("model.json", model.to_record())
        saved_model = model.from_record(folder.read_json("model.json"))
        if saved_model.to_record() != model.to_record():
            log.warning(
                "%s goes on with the model it first started with; use a new folder for another",
                self.path,
            )
        return saved_model

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select only the rows and columns the job needs before the shuffle."""
        return stream

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the remaining transformations and configure the sink."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        remember_for: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If omitted, process available data and stop.

        `remember_for` bounds the state (see `deduplicate_stream`). Set it on every run or never.
        """
        stream = self.prepare(stream)
        if self.KEY:
            stream = deduplicate_stream(stream, self.KEY, remember_for)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
        )
        with default_settings(
            stream.sparkSession, STATE_STORE_CONF | NARROW_ROW_ARROW_CONF
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame, remember_for: str | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream, remember_for=remember_for).awaitTermination()


class VersionedTableJob(StreamJob):
    """A streaming job that updates versioned tables.

    Each batch's changes are committed together with its batch ID, so a batch replayed after a restart
    is not applied twice. The `GROWING` tables are appended to on every batch and compacted as their
    folders accumulate, so readers do not have to list one folder per batch.
    """

    SCHEMAS: Mapping[str, str]
    GROWING: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.tables = VersionedTables(spark, f"{path}/tables", self.SCHEMAS)

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        """Apply one micro-batch to the next version of the tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply_once)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.latest().notes.get("batch_id", -1):
            # A replayed batch must still be evaluated so its keys are added to the deduplication state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.tables.update() as draft:
            draft.notes["batch_id"] = batch_id
            self.apply(batch_df, draft)
        for table in self.GROWING:
            self.tables.merge_folders(table)


def upsert_counts(
    draft: Draft, table: str, counts: DataFrame, keys: Sequence[str], partition: Column
) -> DataFrame:
    """Add `counts` to the stored totals. Rewrite only the affected partitions and return their updated contents."""
    counts = checkpointed(counts)
    affected = [
        name for (name,) in counts.select(partition.cast("string")).distinct().collect()
    ]
    sums = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    draft.replace(
        table,
        draft.read(table, affected).unionByName(counts).groupBy(*keys).agg(*sums),
        partition,
        gather=True,
    )
    return draft.read(table, affected)
