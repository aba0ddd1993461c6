"""Surrogate IDs and line numbers for rows without a natural key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from kerbside.errors import InputError
from kerbside.operators.lookup_join import join_lookup
from kerbside.sources.tables import write_table

# A file-ordered ID stores the file's rank in the high bits and the position in the file (up to 1 TiB) in the low bits.
_POSITION_BITS = 40
MAX_FILES = 1 << (63 - _POSITION_BITS)
# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_ids(df: DataFrame, path: str, output_col: str = "row_id") -> DataFrame:
    """Assign a unique ID to every row without a shuffle.

    Generated IDs can change whenever Spark recomputes a plan, so they are materialized by writing
    the rows to `path`. Every later read or join of the result sees the same IDs.
    """
    return write_table(
        df.select(monotonically_increasing_id().alias(output_col), "*"), path
    )


def with_ids_in_file_order(
    df: DataFrame, source_path: str, path: str, output_col: str
) -> DataFrame:
    """Assign increasing, non-consecutive IDs ordered by file path and position within the file.

    `df` must be read directly from `source_path`. The IDs are generated in the same pass that writes the
    rows to `path`. Only the file ranks are broadcast: two numbers per file, for at most `MAX_FILES` files.
    """
    if len(df.inputFiles()) > MAX_FILES:
        raise InputError(
            f"{source_path} has more than {MAX_FILES} files, which is too many to number"
        )
    path_hash = xxhash64("_metadata.file_path").alias("_file")
    rank = row_number().over(Window.orderBy("path")).cast("bigint") - 1
    files = (
        df.sparkSession.read.format("binaryFile")
        .load(source_path)
        .select(path_hash, "path", "length")
    )
    size_error = raise_error(
        concat(
            "path", lit(" is too large to number; split it into files under a terabyte")
        )
    )
    file_ranks = files.select(
        "_file",
        when(col("length") < 2**_POSITION_BITS, rank)
        .otherwise(size_error)
        .alias("_rank"),
    )
    ranked_df = df.select("*", path_hash, _position_in_file(df).alias("_place")).join(
        broadcast(file_ranks), "_file"
    )
    row_id = shiftleft("_rank", _POSITION_BITS) + col("_place")
    return write_table(
        ranked_df.select(row_id.alias(output_col), "*").drop(
            "_file", "_rank", "_place"
        ),
        path,
    )


def with_row_number_per_file(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers per file, even when a file is split across tasks.

    `df` must be read directly from a file source. Row IDs are consecutive within a file block, so a
    running total of block row counts gives the offset that converts them to row numbers.
    """
    block_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
    )
    indexed_df = with_row_ids(df.withColumn("_block", block_key), path, output_col)
    block_stats = indexed_df.groupBy("_block").agg(
        F.max(output_col).alias("last_id"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("_block.file").orderBy("_block.offset")
    )
    id_offsets = block_stats.select(
        "_block", (last_line_no - col("last_id")).alias("_shift")
    )
    joined_df = join_lookup(
        indexed_df, id_offsets, "_block", "inner", numbered_by=output_col
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        *id_offsets.columns
    )


def _position_in_file(df: DataFrame) -> Column:
    if "row_index" in df.select("_metadata").schema[0].dataType.names:
        return col("_metadata.row_index")
    # A task reads fewer lines than a block has bytes, so the position never reaches the next block's offset.
    return col("_metadata.file_block_start") + monotonically_increasing_id().bitwiseAND(
        _ROW_INDEX_MASK
    )
