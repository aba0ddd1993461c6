"""Validation and type inference for uploaded trip files, given as rows of `file_name`, `line_no` and `line_text`.

Line 1 of a file is its header. Raw lines are never grouped by file, so a large file is processed
in parallel across all of its input partitions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    posexplode,
    size,
    struct,
    translate,
    when,
)

from kerbside.functions.clock import parse_month_first, parse_year_first
from kerbside.functions.csv_text import csv_fields, parse_decimal
from kerbside.functions.geometry import has_finite_coordinates
from kerbside.functions.numeric import with_pushdown_barrier, finite_or_null
from kerbside.operators.features import PICKUP_COLUMNS, COLUMN_RENAMES
from kerbside.operators.lookup_join import join_lookup

HEADER_LINE = 1


def parse_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the field count (`n_fields`) and trip column positions (`places`) of each file with a valid header.

    Positions are 1-based, or 0 for a missing column. Names match case-insensitively, using the first match.
    """
    lowercase_df = lines_df.withColumn(
        "line_text", translate("line_text", ascii_uppercase, ascii_lowercase)
    )
    positions = [
        array_position("names", name).cast("int").alias(alias)
        for name, alias in COLUMN_RENAMES.items()
    ]
    n_fields = size("names").alias("n_fields")
    layouts_df = _parse_headers(lowercase_df).select(
        "file_name", n_fields, struct(*positions).alias("places")
    )
    return layouts_df.filter(
        least(*(f"places.{COLUMN_RENAMES[name]}" for name in PICKUP_COLUMNS)) > 0
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `pickup_ts`, `lon`, `lat` and `surcharge` from each line and add the first failed check as `reason`.

    The reasons are 'header' (missing, or lacks a pickup column), 'shape' (malformed quotes or the
    wrong number of fields), 'no_time', 'bad_time' and 'position'. An invalid surcharge becomes null
    without rejecting the line. `outcome` is 'header' for line 1, and 'accepted' or 'rejected' otherwise.
    """

    def get_field(name: str) -> Column:
        return get("fields", col(f"places.{name}") - 1)

    raw_timestamp = get_field("pickup_ts")
    numeric_cols = {
        name: parse_decimal(get_field(name)) for name in ("lon", "lat", "surcharge")
    }
    reason = (
        when(col("n_fields").isNull(), "header")
        .when(col("line_no") == HEADER_LINE, None)
        .when(~array_size("fields").eqNullSafe(col("n_fields")), "shape")
        .when(raw_timestamp == "", "no_time")
        .when(col("pickup_ts").isNull(), "bad_time")
        .when(~has_finite_coordinates(), "position")
    )
    outcome = when(col("line_no") == HEADER_LINE, "header").when(
        col("reason").isNull(), "accepted"
    )
    fields_df = lines_df.withColumn("fields", csv_fields("line_text"))
    return (
        join_lookup(
            fields_df,
            parse_file_layouts(lines_df),
            "file_name",
            "left",
            numbered_by="line_no",
        )
        .withColumns(
            {
                "pickup_ts": coalesce(
                    parse_year_first(raw_timestamp), parse_month_first(raw_timestamp)
                ),
                **numeric_cols,
            }
        )
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumns(
            {
                "outcome": outcome.otherwise("rejected"),
                "surcharge": finite_or_null("surcharge"),
            }
        )
        .drop("fields", "n_fields", "places")
    )


def summarise_files(validated_df: DataFrame) -> DataFrame:
    """Return each file's accepted and rejected line counts and the time range of its accepted pickups."""
    accepted_time = when(col("outcome") == "accepted", col("pickup_ts"))
    return validated_df.groupBy("file_name").agg(
        count(accepted_time).alias("n_accepted"),
        count_if(col("outcome") == "rejected").alias("n_rejected"),
        F.min(accepted_time).alias("first_pickup"),
        F.max(accepted_time).alias("last_pickup"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each file.

    Lines whose field count differs from the header's are ignored. Values are aggregated by file, field
    count and position before the join with the headers, so the raw lines are never joined.
    """
    value = col("value")
    # One bit flag per type, so the types seen in a column can be aggregated with bitwise OR.
    int_flag = 1
    double_flag = 2
    timestamp_flag = 4
    string_flag = 8
    type_flag = (
        when(value == "", 0)
        .when(
            value.rlike(r"\A-?\d++(?:\.\d++)?\z"),
            when(value.contains("."), double_flag).otherwise(int_flag),
        )
        .when(parse_year_first(value).isNotNull(), timestamp_flag)
        .otherwise(string_flag)
    )
    join_keys = ["file_name", "n_fields", "place"]
    column_stats_df = (
        lines_df.filter(col("line_no") != HEADER_LINE)
        .select(
            "file_name", with_pushdown_barrier(csv_fields("line_text")).alias("fields")
        )
        .select("file_name", array_size("fields").alias("n_fields"), "fields")
        .select("file_name", "n_fields", posexplode("fields").alias("place", "value"))
        .groupBy(*join_keys)
        .agg(
            bit_or(type_flag).alias("kinds"),
            count_if(value != "").alias("n_values"),
            count_if(value == "").alias("n_empty"),
        )
    )
    header_columns_df = _parse_headers(lines_df).select(
        "file_name",
        size("names").alias("n_fields"),
        posexplode("names").alias("place", "column_name"),
    )
    inferred_type = (
        when(col("kinds") == int_flag, "integer")
        .when(col("kinds").isin(double_flag, int_flag | double_flag), "double")
        .when(col("kinds") == timestamp_flag, "timestamp")
        .otherwise("string")
    )
    return (
        header_columns_df.join(column_stats_df, join_keys, "left")
        .fillna(0, ["n_values", "n_empty"])
        .withColumns({"position": col("place") + 1, "inferred_type": inferred_type})
        .select(
            "file_name",
            "position",
            "column_name",
            "inferred_type",
            "n_values",
            "n_empty",
        )
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    column_names = with_pushdown_barrier(csv_fields("line_text")).alias("names")
    return lines_df.filter(col("line_no") == HEADER_LINE).select(
        "file_name", column_names
    )
