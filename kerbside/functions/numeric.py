"""Numeric expressions that handle nulls, non-finite values and division by zero."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in a single call.

    Catalyst constant-folds it into an object referenced by the generated code, so an iterative job
    can change the value without recompiling its stage.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap an expression for `select` or `withColumn` so that it blocks predicate pushdown.

    Catalyst inlines an ordinary expression into every filter on it, including the null checks it
    infers from joins. For an expensive expression, that doubles the cost of a scan.
    """
    return explode(array(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to a Parquet scan.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator`, or null if `denominator` is zero."""
    return ratio(as_column(numerator) * 100.0, denominator)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows that match `where`, returning zero instead of null if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
