"""Deduplicate redelivered stream records by key."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

# RocksDB keeps seen keys on disk, and changelog checkpointing uploads only each batch's new keys.
STATE_STORE_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(
    stream: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Keep the first row for each `key`, no matter how late it arrives. Only keys are stored in state.

    Keys are retained indefinitely unless `state_ttl` gives a duration, such as '30 days', after which
    no duplicate can arrive. The TTL uses processing time: an event-time watermark would drop late
    first deliveries, and a single bad timestamp could advance it by years.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so an endlessly retried
    message would overload one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    locally_deduplicated = stream.mapInArrow(deduplicate_within_batches, stream.schema)
    if state_ttl is None:
        return locally_deduplicated.dropDuplicates([key])
    watermarked = locally_deduplicated.withColumn(
        "_seen_at", current_timestamp()
    ).withWatermark("_seen_at", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("_seen_at")
