"""Exact order statistics without a global sort."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    get,
    lit,
    try_subtract,
    when,
)

from kerbside.functions.numeric import nested_literal
from kerbside.limits import MAX_GROUPS
from kerbside.sources.tables import collect_bounded

# Limits on the number of histogram buckets in one pass: per search range, and across all ranges.
PARTS_PER_RANGE = 1024
BUCKETS_PER_PASS = 32_768


class _SearchRange(NamedTuple):
    """An inclusive range from `low` to `high`, within which the target value has 1-based rank `place`."""

    low: float
    high: float
    place: int


def find_nth_smallest_by_group(
    df: DataFrame, group: str, value: str, rank_fn: Callable[[int], int]
) -> dict[int, float]:
    """Return the `value` at 1-based ascending rank `rank_fn(n)` for each integer `group` of n rows.

    Each pass splits every group's search range into equal-width buckets, counts them map-side, and
    keeps the bucket containing the target rank. Only the bucket aggregates are shuffled, so skewed
    groups add no extra cost. Nulls and NaNs are ignored, and groups with a target rank below 1
    are omitted.
    """
    df = df.select(col(group).alias("group"), col(value).alias("value")).dropna()
    group_stats_df = df.groupBy("group").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    ranges = {
        key: _SearchRange(low, high, min(rank_fn(n), n))
        for key, low, high, n in collect_bounded(group_stats_df, MAX_GROUPS)
        if rank_fn(n) >= 1
    }
    while unresolved := {
        key: interval
        for key, interval in ranges.items()
        if interval.low < interval.high
    }:
        ranges |= _narrow_ranges(df, unresolved)
    return {key: interval.low for key, interval in ranges.items()}


def find_nth_smallest(
    df: DataFrame, value: str, rank_fn: Callable[[int], int]
) -> float | None:
    """Return the value at ascending rank `rank_fn(n)` of n rows, or None if n is 0 or the rank is below 1."""
    return find_nth_smallest_by_group(
        df.select(lit(0).alias("_all"), value), "_all", value, rank_fn
    ).get(0)


def select_first_rows(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the `count` rows with the lowest unique `key`. Unlike `orderBy().limit()`, they stay distributed."""
    return df.filter(col(key) <= lit(find_nth_smallest(df, key, lambda _: count)))


def with_range_bucket(
    df: DataFrame, value: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index, the number of ascending `bounds` below `value`, using an unrolled binary search."""
    bounds_array = nested_literal(list(bounds), f"array<{dict(df.dtypes)[value]}>")
    df = df.withColumn(output_col, lit(0))
    bucket = col(output_col)
    for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
        is_above = col(value) > get(bounds_array, bucket + (step - 1))
        df = df.withColumn(output_col, when(is_above, bucket + step).otherwise(bucket))
    return df


def _narrow_ranges(
    df: DataFrame, ranges: dict[int, _SearchRange]
) -> dict[int, _SearchRange]:
    """Narrow each search range to the bucket containing its target rank, in one pass."""
    lows, highs, _ = zip(*ranges.values())
    index = (
        array_position(nested_literal(list(ranges), "array<bigint>"), col("group")) - 1
    )
    array_type = f"array<{dict(df.dtypes)['value']}>"
    value = col("value")
    low = get(nested_literal(lows, array_type), "index")
    high = get(nested_literal(highs, array_type), "index")
    # Use integer subtraction where possible, because large integers lose precision as doubles.
    offset, width = (
        coalesce(try_subtract(end, low), end.cast("double") - low)
        for end in (value, high)
    )
    n_buckets = min(PARTS_PER_RANGE, max(BUCKETS_PER_PASS // len(ranges), 2))
    bucket = when(value == high, n_buckets + 1).otherwise(
        floor(offset / width * n_buckets)
    )
    histogram_df = (
        df.filter(value.between(min(lows), max(highs)))
        .withColumn("index", index)
        .filter(value.between(low, high))
        .groupBy("group", bucket.alias("part"))
        .agg(F.min(value), F.max(value), F.count("*"))
    )

    narrowed = {}
    remaining_ranks = {key: interval.place for key, interval in ranges.items()}
    for key, _, bucket_min, bucket_max, n in sorted(histogram_df.collect()):
        if 0 < remaining_ranks[key] <= n:
            narrowed[key] = _SearchRange(bucket_min, bucket_max, remaining_ranks[key])
        remaining_ranks[key] -= n
    if narrowed.keys() != ranges.keys():
        raise RuntimeError("the rows changed between two passes")
    return narrowed
