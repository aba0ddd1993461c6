"""Target tables for ingesting uploaded trip files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from kerbside.operators.lookup_join import join_lookup
from kerbside.operators.uploads import validate_lines, summarise_files
from kerbside.sources.files import Folder
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.versioned import VersionedTables

LINES_PER_BATCH = 1_000_000_000
COMPACTION_THRESHOLD_LINES = 10_000_000
TRIP_COLUMNS = ("file_name", "line_no", "pickup_ts", "lon", "lat", "surcharge")
QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")

_SCHEMAS = {
    "lines": (
        "file_name string, line_no bigint, outcome string, pickup_ts timestamp_ntz, lon double, lat double,"
        " surcharge double, reason string, line_text string"
    ),
    "ledger": (
        "file_name string, n_accepted bigint, n_rejected bigint, first_pickup timestamp_ntz,"
        " last_pickup timestamp_ntz"
    ),
}


class UploadTables:
    """Typed trips, quarantined lines and a ledger of loaded files under `path`, updated atomically.

    Trips and quarantine are partitions of a single write, so every line is parsed exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = VersionedTables(spark, path, _SCHEMAS)

    def load(
        self,
        lines: DataFrame,
        lines_per_batch: int = LINES_PER_BATCH,
        merge_below: int = COMPACTION_THRESHOLD_LINES,
    ) -> None:
        """Load complete files, skipping any that are already in the ledger.

        A backlog is split by file into batches of about `lines_per_batch` lines. Each batch is committed
        separately, so a restart only loads the files from uncommitted batches.

        Folders from batches with fewer than `merge_below` lines are compacted as they accumulate, so
        readers do not have to list one folder per load. Larger batches are never rewritten.
        """
        if self._tables.latest().partitions("ledger"):
            incoming_files = lines.select("file_name").distinct()
            loaded_files = (
                self.ledger()
                .select("file_name")
                .join(incoming_files, "file_name", "left_semi")
            )
            lines = join_lookup(
                lines, loaded_files, "file_name", "left_anti", numbered_by="line_no"
            )
        raw_text = when(col("outcome") != "accepted", col("line_text"))
        n_lines = lines.count()
        tier_suffix = "0" if min(n_lines, lines_per_batch) < merge_below else ""
        partition = concat("outcome", lit(tier_suffix))
        for batch in _batch_by_file(lines, math.ceil(n_lines / lines_per_batch)):
            with self._tables.update() as draft:
                written = draft.append(
                    "lines",
                    validate_lines(batch).withColumn("line_text", raw_text),
                    partition,
                )
                draft.extend("ledger", summarise_files(written.read("lines")))
            self._tables.merge_folders("ledger")
            for name in written.partitions("lines"):
                self._tables.merge_folders("lines", name.removesuffix(tier_suffix))

    def trips(self) -> DataFrame:
        """Return the accepted lines as typed trips, with their source file name and line number."""
        return self._lines("accepted").select(*TRIP_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with their raw text and rejection reason."""
        return self._lines("rejected").select(*QUARANTINE_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with its accepted and rejected counts and pickup time range."""
        return self._tables.latest().read("ledger")

    def _lines(self, outcome: str) -> DataFrame:
        version = self._tables.latest()
        return version.read(
            "lines",
            [name for name in version.partitions("lines") if name.startswith(outcome)],
        )


def _batch_by_file(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Batch lines by file name hash. Multiple batches are staged in one pass, so each scans only its own partition."""
    if n_batches <= 1:
        return [lines] * n_batches
    spark = lines.sparkSession
    path = new_scratch_path(lines.sparkSession, "upload-backlog")
    lines.withColumn(
        "batch", pmod(F.hash("file_name"), lit(n_batches))
    ).write.partitionBy("batch").parquet(path)
    return [
        spark.read.schema(lines.schema).parquet(f"{path}/{name}")
        for name in Folder(spark, path).names("batch=*")
    ]
