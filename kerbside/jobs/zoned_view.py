"""Cached temporary view of zoned trips for repeated SQL queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import weekday_name
from kerbside.operators.zone_map import ZoneMap

_ZONE_COUNTS_SQL = """
SELECT zone_id,
       sum(n) AS n_trips,
       sum(if(time_slot = :slot, n, 0)) AS n_in_slot,
       sum(if(weekday = :weekday, n, 0)) AS n_on_weekday,
       sum(if(time_slot = :slot AND weekday = :weekday, n, 0)) AS n_in_both,
       bigint(size(collect_set(time_slot))) AS n_slots,
       bigint(size(collect_set(weekday))) AS n_weekdays
FROM (SELECT zone_id, time_slot, weekday, count(*) AS n FROM IDENTIFIER(:view) GROUP BY ALL)
GROUP BY zone_id
"""


@contextmanager
def zoned_view(
    pickups: DataFrame, zones: ZoneMap, name: str = "zoned_trips"
) -> Iterator[str]:
    """Register the labelled pickups as a temporary view that is cached on first query and dropped on exit.

    The view has `trip_id`, `pickup_ts`, `lon`, `lat`, `zone_id`, `time_slot` and `weekday`.
    """
    catalog = pickups.sparkSession.catalog
    zoned_df = zones.label(pickups).withColumn("weekday", weekday_name("day_no"))
    zoned_df.select(
        "trip_id", "pickup_ts", "lon", "lat", "zone_id", "time_slot", "weekday"
    ).createTempView(name)
    try:
        catalog.cacheTable(name)
        yield name
    finally:
        catalog.dropTempView(name)


def count_zone_trips(
    spark: SparkSession, view_name: str, time_slot: int, weekday: str
) -> DataFrame:
    """Count each non-empty zone's trips in a time slot and on a weekday, using a parameterised query."""
    return spark.sql(
        _ZONE_COUNTS_SQL,
        args={"view": view_name, "slot": time_slot, "weekday": weekday},
    )
