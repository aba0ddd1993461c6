"""Size-balanced sharding with histogram sort, using only DataFrame operations."""

from bisect import bisect_right
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kerbside.functions.numeric import nested_literal
from kerbside.llm.common import get_shuffle_partitions, unique_column_name, materialise
from kerbside.operators.selection import with_range_bucket

N_SHARDS = 8
TOLERANCE = 0.005
GROUP_SHARE = 0.1
MAX_PARTS = 16_384

# A sort key is 40 bits of the text hash followed by 23 bits of the id hash. Each pass resolves one more byte.
_TEXT_BITS, _ID_BITS = 40, 23
_HIDDEN_BITS = (63, 55, 47, 39, 31, 23, 15, 7, 0)


class Probe(NamedTuple):
    """A candidate boundary just above `key`, with the exact cumulative byte and row counts below it."""

    key: int
    bytes: int
    rows: int


class Splitters(NamedTuple):
    """The lower boundary of each partition, and the hot keys that prevent a balanced split."""

    probes: list[Probe]
    blocking_keys: set[int]


class _KeyRange(NamedTuple):
    """The key range between two probes. `only_key` is None if it contains multiple distinct keys."""

    low: Probe
    high: Probe
    only_key: int | None


def document_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for its trailing separator in a shard."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = N_SHARDS,
    tolerance: float = TOLERANCE,
    group_share: float = GROUP_SHARE,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Add `shard`, balanced by byte size, and `slot`, the row's consecutive zero-based index in its shard.

    Rows are ordered by text hash, then id hash. Identical texts stay in one shard unless their total
    size exceeds `group_share` of a shard's bytes. Each boundary is within `tolerance` (a fraction of
    the shard size) of its target offset, or at the nearest edge of the row or group spanning that offset.

    Splitters are computed from a table of keys and sizes, so the documents are shuffled only once.
    Shards are subdivided to match the session's shuffle partition count, capped by `max_parts`. The
    row offset of each splitter is known, so each partition is numbered independently in its own task.

    Null and empty texts count as one byte, and a text larger than a shard leaves other shards empty.
    Ids may be null. Rows with the same `doc_id` and `text` each get a slot. If they prevent a balanced
    split, all copies of that text are salted with a hash of their input position.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance cannot be negative"
        )
    per_shard = ceil(min(get_shuffle_partitions(docs), max_parts) / shards)
    search = partial(
        find_splitters,
        shards=shards,
        per_shard=per_shard,
        tolerance=tolerance,
        group_share=group_share,
    )
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    keyed = docs.withColumn(key_col, _sort_key(col("doc_id")))
    splitters, hot_keys = search(_materialise_sizes(keyed, key_col))
    if hot_keys:
        keyed = _salt_hot_keys(keyed, key_col, hot_keys)
        splitters = search(_materialise_sizes(keyed, key_col)).probes
    keyed = with_range_bucket(
        keyed, key_col, [splitter.key for splitter in splitters[1:]], partition_col
    )

    row_offsets = [
        splitter.rows - splitters[i - i % per_shard].rows
        for i, splitter in enumerate(splitters)
    ]
    position = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, "doc_id"))
        - 1
    )
    slot = (
        get(nested_literal(row_offsets, "array<bigint>"), col(partition_col)) + position
    )
    shard = floor(col(partition_col) / per_shard).cast("int")
    return (
        keyed.repartitionById(len(splitters), partition_col)
        .withColumns({"shard": shard, "slot": slot})
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, mode="errorifexists"
    )


def find_splitters(
    sizes: DataFrame, shards: int, per_shard: int, tolerance: float, group_share: float
) -> Splitters:
    """Find range partition boundaries for (`key`, `size`) rows.

    A partition covers the keys from its probe (exclusive) to the next probe (inclusive). Each pass
    splits every unresolved search interval into 256 buckets and sums their bytes map-side. Only
    these aggregates are collected. Boundaries within a shard only balance the workload, so they may
    be off by a quarter of a partition.
    """
    n_partitions = shards * per_shard
    start = Probe(-1, 0, 0)
    splitters = [start] * n_partitions
    pending = dict.fromkeys(range(1, n_partitions), start)
    total_bytes = None
    hot_keys = set()
    for interval_bits, bucket_bits in zip(_HIDDEN_BITS, _HIDDEN_BITS[1:]):
        if not pending or not (
            buckets := _count_key_ranges(
                sizes, set(pending.values()), interval_bits, bucket_bits
            )
        ):
            break
        total_bytes = total_bytes or buckets[-1].high.bytes
        for i in list(pending):
            del pending[i]
            target = total_bytes * i / n_partitions
            low, high, only_key = buckets[
                bisect_right(buckets, target, key=lambda bucket: bucket.low.bytes) - 1
            ]
            splitters[i] = min(low, high, key=lambda probe: abs(probe.bytes - target))
            is_shard_boundary = i % per_shard == 0
            max_error = (
                tolerance * total_bytes / shards
                if is_shard_boundary
                else total_bytes / n_partitions / 4
            )
            is_single_text = bucket_bits == _ID_BITS or (
                bucket_bits > _ID_BITS and only_key is not None
            )
            keep_together = (
                is_shard_boundary
                and is_single_text
                and high.bytes - low.bytes <= group_share * total_bytes / shards
            )
            if keep_together or abs(splitters[i].bytes - target) <= max_error:
                continue
            if only_key is None:
                pending[i] = low
            elif high.rows - low.rows > 1:
                hot_keys.add(only_key)
    return Splitters(_order_splitters(splitters, per_shard), hot_keys)


def _materialise_sizes(docs: DataFrame, key_col: str) -> DataFrame:
    return materialise(
        docs.select(col(key_col).alias("key"), document_size().alias("size")), "sizes"
    )


def _salt_hot_keys(docs: DataFrame, key_col: str, hot_keys: set[int]) -> DataFrame:
    """Salt all copies of texts that have a hot key, and materialise them so later passes see the same keys."""
    needs_salt = shiftright(key_col, _ID_BITS).isin(
        [hot_key >> _ID_BITS for hot_key in hot_keys]
    )
    salted = docs.filter(needs_salt).withColumn(
        key_col, _sort_key(monotonically_increasing_id())
    )
    return docs.filter(~needs_salt).union(materialise(salted, "copies"))


def _count_key_ranges(
    sizes: DataFrame, lower_bounds: set[Probe], interval_bits: int, bucket_bits: int
) -> list[_KeyRange]:
    """Return the non-empty histogram buckets of the intervals starting at `lower_bounds`, in key order."""
    interval_starts = {
        (probe.key + 1) >> interval_bits: probe for probe in lower_bounds
    }
    histogram = (
        sizes.filter(shiftright("key", interval_bits).isin(list(interval_starts)))
        .groupBy(shiftright("key", bucket_bits))
        .agg(
            F.sum("size"), count("*"), when(F.min("key") == F.max("key"), F.min("key"))
        )
    )
    buckets = []
    for interval, rows in groupby(
        sorted(histogram.collect()), lambda row: row[0] >> (interval_bits - bucket_bits)
    ):
        high = interval_starts[interval]
        for prefix, n_bytes, n_rows, only_key in rows:
            low = high._replace(key=(prefix << bucket_bits) - 1)
            high = Probe(
                low.key + 2**bucket_bits, low.bytes + n_bytes, low.rows + n_rows
            )
            buckets.append(_KeyRange(low, high, only_key))
    return buckets


def _order_splitters(splitters: list[Probe], per_shard: int) -> list[Probe]:
    """Sort splitters, which can converge out of order across passes. Shard boundaries take precedence."""
    shard_bounds = [*sorted(splitters[::per_shard]), max(splitters)]
    clamped_splitters = [
        min(
            max(splitter, shard_bounds[i // per_shard]),
            shard_bounds[i // per_shard + 1],
        )
        for i, splitter in enumerate(splitters)
        if i % per_shard
    ]
    return sorted(shard_bounds[:-1] + clamped_splitters)


def _sort_key(tie_breaker: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS).bitwiseOR(
        shiftrightunsigned(xxhash64(tie_breaker), 64 - _ID_BITS)
    )
