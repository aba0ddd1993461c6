"""A persisted demand model that is updated incrementally as trips are corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, when

from kerbside.functions.clock import weekday_name
from kerbside.functions.numeric import total
from kerbside.jobs.zoned_table import ZonedTripTable
from kerbside.operators.demand_model import TIME_KEYS, DemandModel
from kerbside.operators.features import with_slot_and_day
from kerbside.operators.zone_map import ZoneMap
from kerbside.sources.versioned import Draft

_CELL_KEYS = ["zone_id", *TIME_KEYS]
_COUNT_COLUMNS = ("n_before", "n_removed", "n_added")


class CorrectedDemandModel(ZonedTripTable):
    """Demand counts for a zoned trip table, committed with each table version.

    The table records each corrected trip's previous contribution. A merge subtracts that and adds
    the new version, so unchanged trips are never relabelled or recounted.
    """

    SCHEMAS = {
        **ZonedTripTable.SCHEMAS,
        "cells": "zone_id bigint, time_slot int, day_no int, n_before bigint, n_removed bigint, n_added bigint",
    }

    def model(self) -> DemandModel:
        """Return the demand model for the latest table version."""
        version = self._tables.latest()
        return DemandModel.from_cells(
            _with_n_trips(version.read("cells")),
            ZoneMap.from_table(version.read("zones")),
        )

    def counts(self) -> DataFrame:
        """Return the original, removed, added and net trip counts per zone and slot or weekday."""
        features = create_map(
            lit("time_slot"),
            col("time_slot").cast("string"),
            lit("weekday"),
            weekday_name("day_no"),
        )
        cells = (
            self._tables.latest()
            .read("cells")
            .select("*", explode(features).alias("feature", "value"))
        )
        counts = _with_n_trips(_sum_counts(cells, "zone_id", "feature", "value"))
        return counts.filter((col("n_before") > 0) | (col("n_trips") > 0))

    def _created(self, draft: Draft) -> None:
        _apply_count_deltas(
            draft, _build_count_deltas(draft.read("trips"), n_before=lit(1))
        )

    def _merged(self, draft: Draft, replaced: DataFrame, changed: DataFrame) -> None:
        is_original = col("correction_id").isNull()
        retractions = _build_count_deltas(
            replaced, n_removed=when(is_original, 1), n_added=when(~is_original, -1)
        )
        _apply_count_deltas(
            draft, retractions.union(_build_count_deltas(changed, n_added=lit(1)))
        )


def _build_count_deltas(trips: DataFrame, **deltas: Column) -> DataFrame:
    """Return the cell keys and count deltas for each trip that has a zone."""
    zoned_trips = with_slot_and_day(trips.filter(col("zone_id").isNotNull()))
    return zoned_trips.select(
        *_CELL_KEYS, *(deltas.get(name, lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )


def _apply_count_deltas(draft: Draft, deltas: DataFrame) -> None:
    draft.replace(
        "cells", _sum_counts(draft.read("cells").union(deltas), *_CELL_KEYS).coalesce(1)
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))


def _with_n_trips(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "n_trips", col("n_before") - col("n_removed") + col("n_added")
    )
