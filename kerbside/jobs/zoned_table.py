"""Versioned table of zone-labelled trips, with corrections applied as upserts and deletes."""

import math
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, when

from kerbside.errors import InputError
from kerbside.operators.features import usable_pickups, rename_trip_columns
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.versioned import Draft, Version, VersionedTables

TRIPS_PER_BLOCK = 100_000_000
COMPACTION_RATIO = 0.2

_TRIP_COLUMNS = ["trip_id", "pickup_ts", "lon", "lat", "zone_id"]
_ROW_SCHEMA = (
    "trip_id bigint, pickup_ts timestamp_ntz, lon double, lat double, zone_id bigint,"
    " correction_id bigint, issued_at timestamp_ntz"
)


class ZonedTripTable:
    """Merge-on-read table of zoned trips at `path`, partitioned into blocks by trip id range.

    A merge appends new corrections to `changes`, which is reconciled with `trips` at read time.
    A block is compacted only when its changes exceed a fraction of its size, so amortised write
    amplification is constant regardless of table size.

    Each row records the correction that produced it, and a deleted trip is kept as a tombstone with
    a null zone. This makes duplicate and stale corrections no-ops.
    """

    SCHEMAS = {
        "zones": TABLE_SCHEMAS["zone_centroids"],
        "trips": _ROW_SCHEMA,
        "changes": _ROW_SCHEMA,
    }

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tables = VersionedTables(spark, path, self.SCHEMAS)

    def exists(self) -> bool:
        return "blocks" in self._tables.latest().notes

    def create(
        self, trips: DataFrame, zones: ZoneMap, trips_per_block: int = TRIPS_PER_BLOCK
    ) -> None:
        """Label and write the valid trips, and store the zone map for labelling later corrections."""
        if self.exists():
            raise FileExistsError(
                f"{self._tables.folder.path} already holds zoned trips"
            )
        n_trips, min_id, max_id = trips.agg(
            F.count("*"), F.min("trip_id"), F.max("trip_id")
        ).first()
        ids_per_trip = (max_id - min_id + 1) / n_trips if n_trips else 1.0
        with self._tables.update() as draft:
            draft.notes["blocks"] = {
                "first_id": min_id or 0,
                "width": ids_per_trip * trips_per_block,
            }
            draft.replace("zones", zones.to_table(self._spark).coalesce(1))
            draft.replace(
                "trips",
                zones.label(usable_pickups(trips)).select(*_TRIP_COLUMNS),
                _block_id(draft),
                gather=True,
            )
            blocks = draft.partitions("trips")
            draft.notes.update(
                sizes={block: math.ceil(n_trips / len(blocks)) for block in blocks},
                changes={},
            )
            self._created(draft)

    def merge(
        self, corrections: DataFrame, compaction_ratio: float = COMPACTION_RATIO
    ) -> None:
        """Apply each trip's latest correction, ordered by `issued_at` and then `correction_id`."""
        if not self.exists():
            raise InputError(
                f"{self._tables.folder.path} holds no zoned trips to correct"
            )
        with self._tables.update() as draft:
            base_version = self._tables.latest()
            block_id = _block_id(draft)
            affected_blocks = [
                block for (block,) in corrections.select(block_id).distinct().collect()
            ]
            incoming_df = _corrections_to_rows(
                corrections, ZoneMap.from_table(draft.read("zones"))
            )
            appended = draft.append(
                "changes",
                _filter_newer_corrections(
                    incoming_df, _versions(base_version, affected_blocks)
                ),
                block_id,
                gather=True,
            )
            if changed_blocks := appended.partitions("changes"):
                changes_df = appended.read("changes")
                draft.notes["changes"] = Counter(
                    draft.notes["changes"]
                ) + _count_rows_by_block(changes_df, block_id)
                replaced_df = _get_latest_records(
                    _versions(base_version, changed_blocks).join(
                        changes_df, "trip_id", "left_semi"
                    )
                )
                self._merged(draft, replaced_df, changes_df)
        self.compact(compaction_ratio)

    def compact(self, compaction_ratio: float = 0.0) -> None:
        """Compact the blocks whose change count exceeds `compaction_ratio` times their row count."""
        metadata = self._tables.latest().notes
        if blocks_to_compact := [
            block
            for block, count in metadata["changes"].items()
            if count > compaction_ratio * metadata["sizes"].get(block, 0)
        ]:
            with self._tables.update() as draft:
                draft.replace(
                    "trips",
                    _read_current_rows(draft, blocks_to_compact),
                    _block_id(draft),
                    gather=True,
                )
                draft.drop("changes", blocks_to_compact)
                draft.notes["sizes"] |= _count_rows_by_block(
                    draft.read("trips", blocks_to_compact), _block_id(draft)
                )
                draft.notes["changes"] = {
                    block: metadata["changes"][block]
                    for block in draft.partitions("changes")
                }

    def read(self) -> DataFrame:
        """Return the current trips, with the `correction_id` applied to each, if any."""
        version = self._tables.latest()
        changed_blocks = version.partitions("changes")
        trips = version.read(
            "trips", set(version.partitions("trips")) - set(changed_blocks)
        ).union(_read_current_rows(version, changed_blocks))
        return trips.filter(col("zone_id").isNotNull()).select(
            *_TRIP_COLUMNS, "correction_id"
        )

    def _created(self, draft: Draft) -> None:
        """Subclass hook for writing additional tables in the same commit as the initial load."""

    def _merged(
        self, draft: Draft, replaced_df: DataFrame, changes_df: DataFrame
    ) -> None:
        """Subclass hook for updating derived tables when `changes_df` supersedes `replaced_df`."""


def _block_id(version: Version) -> Column:
    """Map `trip_id` to its block id. Ids outside the initial range map to new blocks of the same width."""
    block_config = version.notes["blocks"]
    return floor(
        (col("trip_id") - float(block_config["first_id"])) / block_config["width"]
    )


def _count_rows_by_block(df: DataFrame, block_id: Column) -> Counter:
    return Counter(dict(df.groupBy(block_id.cast("string")).count().collect()))


def _versions(version: Version, blocks: Collection) -> DataFrame:
    return version.read("trips", blocks).union(version.read("changes", blocks))


def _read_current_rows(version: Version, blocks: Collection) -> DataFrame:
    changes_df = version.read("changes", blocks)
    return (
        version.read("trips", blocks)
        .join(changes_df, "trip_id", "left_anti")
        .union(_get_latest_records(changes_df))
    )


def _corrections_to_rows(corrections: DataFrame, zones: ZoneMap) -> DataFrame:
    """Corrections in the layout of the table. One that leaves no usable trip has no zone."""
    zoned_df = zones.label(rename_trip_columns(corrections), keep_unplaced=True)
    is_valid = ~col("voided") & col("pickup_ts").isNotNull()
    return zoned_df.withColumn("zone_id", when(is_valid, col("zone_id"))).select(
        *_TRIP_COLUMNS, "correction_id", "issued_at"
    )


def _filter_newer_corrections(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each trip's latest incoming row if it is newer than every correction stored for that trip."""
    applied_df = existing_df.select("trip_id", "correction_id", "issued_at").filter(
        col("correction_id").isNotNull()
    )
    applied_df = applied_df.join(
        incoming_df.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    candidates_df = incoming_df.withColumn("is_applied", lit(False)).unionByName(
        applied_df.withColumn("is_applied", lit(True)), allowMissingColumns=True
    )
    return _get_latest_records(candidates_df, "is_applied").filter(~col("is_applied"))


def _get_latest_records(df: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Return the latest record for each trip. Original rows have null correction fields, so they sort as oldest."""
    latest_record = max_by(
        struct("*"), struct("issued_at", "correction_id", *tiebreak_cols)
    )
    return df.groupBy("trip_id").agg(latest_record.alias("newest")).select("newest.*")
