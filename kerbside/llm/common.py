"""Shared helpers for corpus operators: intermediate table materialisation, document keys and Arrow UDFs."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kerbside.llm.kernels.arrays import SLICE_BYTES, slice_by_bytes
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import write_table

KEY = ("doc", "variant")
_NULL_ID_SENTINEL = 2**63 - 1


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates its lineage and gives Spark size statistics. Joins against the result use a broadcast
    if it is small, and otherwise a shuffle whose skewed partitions adaptive query execution splits.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


def sample_by_hash(df: DataFrame, n_rows: int, size: int, *hash_cols: str) -> DataFrame:
    """Sample at most `size` of the `n_rows` rows by hashing `hash_cols`, independently of partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(*hash_cols), 11) / 2.0**53
    # Pre-filter so that the tasks' combined output is not far larger than the sample.
    return (
        df.filter(hash_fraction * n_rows < 2 * size + 100)
        .orderBy(hash_fraction)
        .limit(size)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the `KEY` columns: the id, with nulls last, and a hash that distinguishes texts sharing an id."""
    return [_doc_id_nulls_last().alias("doc"), xxhash64("text").alias("variant")]


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto the documents. `lookup_df` must be unique on `KEY`."""
    struct_name = unique_column_name(docs, "facts")
    hash_name = unique_column_name(docs, "variant")
    lookup_struct = col(struct_name)
    # Hash the text before the join so that it is not shuffled if the caller drops it.
    keyed_df = docs.withColumn(hash_name, xxhash64("text"))
    join_condition = (_doc_id_nulls_last() == lookup_struct["doc"]) & (
        col(hash_name) == lookup_struct["variant"]
    )
    joined_df = keyed_df.join(
        lookup_df.select(struct("*").alias(struct_name)), join_condition, how
    )
    new_columns = {
        field: lookup_struct[field] for field in lookup_df.columns if field not in KEY
    }
    return joined_df.withColumns(new_columns).drop(struct_name, hash_name)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    struct_name = unique_column_name(df, "record")
    df = df.withColumn(struct_name, struct_col)
    return df.withColumns(
        {
            field: col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF that calls `kernel` on slices holding about `slice_bytes` of its first argument."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_kernel, return_type)


def _doc_id_nulls_last() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
