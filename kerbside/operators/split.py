"""Train/test splitting without leakage from duplicate rows.

Rows are compared by grouping, so nulls equal nulls and NaN equals NaN. Grouping also deduplicates
map-side, which avoids skew: the anti-join behind `subtract` would send every copy of a heavily
duplicated row to one task.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.operators.selection import select_first_rows, find_nth_smallest
from kerbside.sources.scratch import checkpointed

TRAIN_FRACTION = 0.8


class HoldoutSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def split_holdout(
    trips: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    train_rows: int | None = None,
    test_rows: int | None = None,
    key: str = "trip_id",
) -> HoldoutSplit:
    """Split trips in `key` order into train and test sets, dropping test rows that duplicate an earlier row.

    Duplicates match on every column except `key`. The training set is not deduplicated. `train_rows`
    overrides `train_fraction` with a fixed size, and `test_rows` limits the test set to its first rows.
    """

    def get_train_size(n_rows: int) -> int:
        return (
            math.floor(Fraction(str(train_fraction)) * n_rows)
            if train_rows is None
            else train_rows
        )

    max_train_key = find_nth_smallest(trips, key, get_train_size)
    is_train = lit(False) if max_train_key is None else col(key) <= max_train_key
    non_key_cols = [col(f"`{name}`") for name in trips.drop(key).columns]
    deduplicated_df = trips.groupBy(*non_key_cols).agg(F.min(key).alias(key))
    test_df = deduplicated_df.filter(~is_train).select(
        *(f"`{name}`" for name in trips.columns)
    )
    if test_rows is not None:
        test_df = select_first_rows(checkpointed(test_df), key, test_rows)
    return HoldoutSplit(trips.filter(is_train), test_df)


def exclude_seen_rows(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that do not appear in `seen_df`."""
    combined_df = df.withColumn("_seen", lit(False)).unionByName(
        seen_df.withColumn("_seen", lit(True))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter(~col("_seen"))
        .drop("_seen")
    )
