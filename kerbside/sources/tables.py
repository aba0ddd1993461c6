"""Parquet table I/O and conversion between DataFrames and driver-side rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from kerbside.limits import Limit
from kerbside.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 5000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added.

    A large backlog is split into micro-batches, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source requires a directory or a glob, and a glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new directory and read it back."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], struct_type.names),
        struct_type,
    )


def collect_bounded(df: DataFrame, limit: Limit) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating if the row count exceeds `limit`."""
    rows = df.take(limit.value(df.sparkSession) + 1)
    limit.check(df.sparkSession, len(rows))
    return rows
