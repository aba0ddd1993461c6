"""Expressions for strict CSV parsing.

`from_csv` requires one schema for all rows and silently repairs malformed quotes. Uploaded files have
different schemas and their malformed lines must be reported, so they are parsed with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from kerbside.functions.numeric import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def csv_fields(line: ColumnOrName) -> Column:
    """Split a line into untrimmed fields. Returns null unless quotes enclose whole fields and are doubled inside."""
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_case = when(~line.contains('"'), split(line, ","))
    return unquoted_case.when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Returns null for padded strings and values such as `NaN`, `0,3` or `1f`."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
