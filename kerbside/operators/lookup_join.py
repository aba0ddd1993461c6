"""Skew-resistant joins between a large DataFrame and a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, octet_length, struct, to_json

from kerbside.functions.numeric import total
from kerbside.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, numbered_by: str
) -> DataFrame:
    """Join `df` to a lookup table while avoiding key skew. Supports inner, left, semi and anti joins.

    If the lookup's estimated size is small enough, it is broadcast to avoid shuffling `df`.
    Otherwise the join key is salted by ranges of `numbered_by`, which must be unique within each key,
    and each lookup row is replicated once per salt. Only hot keys need more than one copy.
    """
    lookup_df = checkpointed(lookup_df)
    (size_bytes,) = lookup_df.agg(total(octet_length(to_json(struct("*"))))).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    salted_df = df.withColumn("_salt", floor(col(numbered_by) / ROWS_PER_SALT))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
