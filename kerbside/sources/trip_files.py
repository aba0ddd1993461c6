"""Readers for user-supplied trip files: CSV with a header, or Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kerbside.errors import InputError
from kerbside.functions.clock import parse_exported_time
from kerbside.sources.row_ids import with_row_number_per_file
from kerbside.sources.scratch import new_scratch_path

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_trips(
    spark: SparkSession,
    path: str,
    schema: str | None,
    required_cols: Iterable[str],
    multi_line: bool = False,
) -> DataFrame:
    """Read trips as Parquet if `path` ends in `.parquet`, otherwise as CSV via `read_trip_csv`.

    Column names are lowercased. Raises `InputError` if a required column is missing.
    """
    trips = (
        spark.read.parquet(path)
        if is_parquet(path)
        else read_trip_csv(spark, path, schema, multi_line)
    )
    column_names = [name.lower() for name in trips.columns]
    if missing_cols := [name for name in required_cols if name not in column_names]:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing_cols)}")
    return trips.toDF(*column_names)


def read_trip_csv(
    spark: SparkSession, path: str, schema: str | None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header, using the types in `schema` or inferring them if it is None.

    Columns are matched by name regardless of case or order, and extra columns remain strings. Malformed
    values become null; a file with a mismatched header fails the read. Set `multi_line` if quoted
    fields contain line breaks, but note that this prevents Spark from splitting large files.
    """
    # Unquoted empty fields are always null. Overriding nullValue preserves a quoted "" as an empty string.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, enforceSchema=False, nullValue="\0"
    )
    dtypes = {
        field.name.lower(): field.dataType
        for field in reader.csv(path, inferSchema=schema is None).schema
    }
    if schema is not None:
        dtypes |= {
            field.name: field.dataType
            for field in StructType.fromDDL(schema)
            if field.name in dtypes
        }
    # Read timestamps as strings, because Spark's parser accepts date-only values and may apply a time zone.
    timestamp_cols = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, TimestampType | TimestampNTZType)
    ]
    fields = [
        StructField(name, StringType() if name in timestamp_cols else dtype)
        for name, dtype in dtypes.items()
    ]
    return reader.csv(path, StructType(fields)).withColumns(
        {name: parse_exported_time(name) for name in timestamp_cols}
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's raw lines as `file_name`, `line_no` and `line_text`, splitting large files across tasks.

    `file_name` is the full path, so files with the same name in different directories remain distinct.
    """
    # Spark percent-encodes paths but leaves "+" literal, so escape it or url_decode would turn it into a space.
    file_name = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = spark.read.text(path).select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )
    numbered_df = with_row_number_per_file(
        lines, new_scratch_path(spark, "numbered-lines"), "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line_text")
