"""A persisted demand model that is updated incrementally with each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.errors import InputError, ModelError
from kerbside.operators.demand_model import COUNTS_SCHEMA, DemandModel
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.versioned import Draft, Version, VersionedTables

# Counts are only valid for the zone map they were computed with, so the two are stored together.
MODEL_TABLES = {"zones": TABLE_SCHEMAS["zone_centroids"], "counts": COUNTS_SCHEMA}
# A model, or a factory function that is called only if no model has been saved.
ModelSource = DemandModel | Callable[[], DemandModel]


def resolve_model(source: ModelSource) -> DemandModel:
    return source() if callable(source) else source


def read_model(version: Version, zones: ZoneMap | None = None) -> DemandModel:
    """Read the model from a version of `MODEL_TABLES`. Pass its `zones` if they are already loaded."""
    if not version.partitions("counts"):
        raise ModelError("no demand model has been saved in this folder")
    return DemandModel.from_counts(
        version.read("counts"), zones or ZoneMap.from_table(version.read("zones"))
    )


def write_model(draft: Draft, model: DemandModel) -> None:
    """Write the model's counts to a draft of `MODEL_TABLES`, along with its zone map on the first write."""
    if not draft.partitions("zones"):
        draft.replace(
            "zones", model.zones.to_table(model.profiles.sparkSession).coalesce(1)
        )
    draft.replace("counts", model.counts().coalesce(1))


class DemandStore:
    """Stores a demand model under `path`, with the ids of merged live trips partitioned by received date."""

    def __init__(self, spark: SparkSession, path: str):
        merged_schema = "trip_id bigint, received_date date, zone_id bigint, time_slot int, day_no int"
        self._tables = VersionedTables(
            spark, path, {**MODEL_TABLES, "merged": merged_schema}
        )

    def exists(self) -> bool:
        return bool(self._tables.latest().partitions("counts"))

    def create(self, model: DemandModel, may_be_empty: bool = True) -> None:
        """Save the initial model. Raises `FileExistsError` if one already exists."""
        if self.exists():
            raise FileExistsError(
                f"{self._tables.folder.path} already holds a demand model"
            )
        with self._tables.update() as draft:
            write_model(draft, model)
            if (
                not may_be_empty
                and draft.read("counts").filter(col("n_trips") > 0).isEmpty()
            ):
                raise InputError(
                    "no usable training trip remains: none has both a pickup time and a finite position"
                )

    def load(self) -> DemandModel:
        """Load a snapshot of the latest model. Later merges do not affect it."""
        return read_model(self._tables.latest())

    def load_first(self) -> DemandModel:
        """Load the initial version of the model."""
        return read_model(self._tables.version(1))

    def load_or_create(
        self, source: ModelSource, may_be_empty: bool = True
    ) -> DemandModel:
        if not self.exists():
            self.create(resolve_model(source), may_be_empty)
        return self.load()

    def merge(self, batch: DataFrame) -> bool:
        """Add the valid pickups whose `trip_id` has not been merged yet. Returns whether there were any.

        Counts and ids are committed atomically, so batches may overlap, be replayed, arrive out of order
        or backfill earlier ones. A redelivered trip keeps its `received_at`, so deduplication only reads
        the ids for the dates in the batch.
        """
        batch = batch.withColumn("received_date", col("received_at").cast("date"))
        dates = [date for (date,) in batch.select("received_date").distinct().collect()]
        with self._tables.update() as draft:
            model = read_model(draft)
            new_trips = batch.dropDuplicates(["trip_id"]).join(
                draft.read("merged", dates), "trip_id", "left_anti"
            )
            written = draft.append(
                "merged",
                model.zones.label(new_trips),
                col("received_date"),
                gather=True,
            )
            if has_new_trips := bool(written.partitions("merged")):
                delta = DemandModel.from_cells(
                    written.read("merged").withColumn("n_trips", lit(1)), model.zones
                )
                write_model(draft, model.plus(delta))
        return has_new_trips
