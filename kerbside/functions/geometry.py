"""Expressions for coordinates. Degrees are treated as planar coordinates, without projection."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt

from kerbside.functions.numeric import ColumnOrName, as_column, is_finite


def has_finite_coordinates() -> Column:
    """Return true if the row's `lat` and `lon` are both finite. (0, 0) is treated as valid."""
    return is_finite("lat") & is_finite("lon")


def distance_to(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the Euclidean distance in degrees from the row's `lat` and `lon` to another point."""
    return sqrt((col("lat") - as_column(lat)) ** 2 + (col("lon") - as_column(lon)) ** 2)
