"""Streaming ingestion of uploaded trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from kerbside.jobs.upload_tables import LINES_PER_BATCH, UploadTables
from kerbside.operators.uploads import HEADER_LINE
from kerbside.streaming.base import StreamJob


class UploadLoader(StreamJob):
    """Loads a stream of lines into `UploadTables`. Each file must arrive within a single batch.

    The ledger is committed atomically with the lines it tracks, so loading is idempotent: replayed
    batches and re-uploaded files add no rows.
    """

    KEY = None

    def __init__(
        self, spark: SparkSession, path: str, lines_per_batch: int = LINES_PER_BATCH
    ):
        super().__init__(spark, path)
        self.tables = UploadTables(spark, f"{path}/tables")
        self.lines_per_batch = lines_per_batch

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        self.tables.load(_deduplicate_files(lines), self.lines_per_batch)


def _deduplicate_files(lines: DataFrame) -> DataFrame:
    """Deduplicate lines only if a file's header appears more than once in the batch, to avoid a needless shuffle."""
    header_counts = (
        lines.filter(col("line_no") == HEADER_LINE).groupBy("file_name").count()
    )
    return (
        lines if header_counts.filter(col("count") > 1).isEmpty() else lines.distinct()
    )
